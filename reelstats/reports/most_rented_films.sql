SELECT film_id, title, count(*) AS num_rentals
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
GROUP BY ALL
ORDER BY num_rentals DESC, film_id
LIMIT 10
