SELECT film_id, count(*) AS approx_rentals, (sum(count(*)) OVER ())::BIGINT AS total_rentals
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
GROUP BY film_id
QUALIFY 1000 * approx_rentals >= total_rentals
