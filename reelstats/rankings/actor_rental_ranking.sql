WITH castings AS (
    SELECT DISTINCT actor_id, film_id FROM film_actor JOIN film USING (film_id)
)
SELECT actor_id,
       count(DISTINCT film_id) AS num_films,
       count(DISTINCT rental_id) AS num_rentals,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       dense_rank() OVER (ORDER BY num_rentals DESC) AS rental_rank
FROM actor
LEFT JOIN castings USING (actor_id)
LEFT JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
LEFT JOIN payment USING (rental_id)
GROUP BY actor_id
