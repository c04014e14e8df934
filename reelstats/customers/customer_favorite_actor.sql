SELECT customer_id, actor_id, count(*) AS num_rentals, count(DISTINCT film_id) AS num_films
FROM rental
JOIN rental_customer USING (customer_id)
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) USING (film_id)
JOIN actor USING (actor_id)
GROUP BY customer_id, actor_id
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY num_rentals DESC, actor_id) = 1
