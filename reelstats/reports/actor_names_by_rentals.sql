SELECT coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS actor_name,
       count(rental_id) AS num_rentals
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
GROUP BY first_name, last_name
ORDER BY num_rentals DESC, actor_name
