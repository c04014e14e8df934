WITH filed AS (
    SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)
), categories AS (
    SELECT name, count(*) AS n, sum(micros) AS total, list(micros ORDER BY micros) AS sorted
    FROM (SELECT *, epoch_us(return_date) - epoch_us(rental_date) AS micros FROM rental)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN filed USING (film_id)
    WHERE micros IS NOT NULL
    GROUP BY ALL
)
SELECT name AS category_name,
       n AS num_rentals,
       total / 1e6 / 3600 / n AS mean_hours,
       sorted[(50 * n + 99) // 100] / 1e6 / 3600 AS p50_hours,
       sorted[(90 * n + 99) // 100] / 1e6 / 3600 AS p90_hours,
       sorted[(99 * n + 99) // 100] / 1e6 / 3600 AS p99_hours
FROM categories
