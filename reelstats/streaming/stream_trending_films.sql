WITH windowed AS (
    SELECT rental_date::DATE - unnest(range(7))::INTEGER AS window_start, film_id
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    WHERE rental_date IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, film_id))::INTEGER
           AS chart_position,
       film_id,
       count(*) AS num_rentals
FROM windowed
GROUP BY window_start, film_id
QUALIFY chart_position <= 10
