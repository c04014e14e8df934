WITH links AS (
    SELECT film_id, count(*) AS num_links
    FROM film_category
    JOIN category USING (category_id)
    GROUP BY ALL
)
SELECT CASE
           WHEN rental.rental_id IS NULL THEN 'no_rental'
           WHEN inventory.inventory_id IS NULL THEN 'no_copy'
           WHEN film.film_id IS NULL THEN 'no_film'
           WHEN num_links IS NULL THEN 'no_category'
           WHEN num_links = 1 THEN 'counted_once'
           ELSE 'counted_repeatedly'
       END AS outcome,
       count(*) AS num_payments,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_paid,
       coalesce(sum(amount * num_links), 0)::DECIMAL(22, 2) AS amount_reported
FROM payment
LEFT JOIN rental ON rental.rental_id = payment.rental_id
LEFT JOIN inventory ON inventory.inventory_id = rental.inventory_id
LEFT JOIN film ON film.film_id = inventory.film_id
LEFT JOIN links ON links.film_id = film.film_id
GROUP BY ALL
