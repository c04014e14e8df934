WITH steps AS (
    SELECT film_id, unnest([rental_date, return_date]) AS moment, unnest([1, -1]) AS step
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date > rental_date)
), levels AS (
    SELECT film_id, moment,
           (sum(step) OVER (PARTITION BY film_id ORDER BY moment))::BIGINT AS num_out
    FROM steps
    WHERE moment IS NOT NULL
), stock AS (
    SELECT film_id, count(*) AS num_copies FROM inventory GROUP BY ALL
)
SELECT film_id, num_copies, num_out AS peak_rentals, moment AS peak_at,
       num_out >= num_copies AS sold_out
FROM levels
JOIN stock USING (film_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY num_out DESC, moment) = 1
