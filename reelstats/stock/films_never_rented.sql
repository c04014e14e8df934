SELECT film_id, title, count(DISTINCT inventory_id) AS num_copies
FROM film
JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
GROUP BY ALL
HAVING count(rental_id) = 0
