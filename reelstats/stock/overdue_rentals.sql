WITH open_rentals AS (
    SELECT rental_id, customer_id, film_id,
           rental_date + to_days(rental_duration) AS due_at,
           (SELECT max(rental_date) FROM rental) AS latest
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    WHERE return_date IS NULL
)
SELECT * EXCLUDE (latest), (epoch_us(latest) - epoch_us(due_at)) / 1e6 / 3600 AS hours_overdue
FROM open_rentals
WHERE due_at < latest
