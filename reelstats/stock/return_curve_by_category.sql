WITH filed AS (
    SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)
), ages AS (
    SELECT name, return_date,
           (epoch_us(coalesce(return_date, (SELECT max(rental_date) FROM rental)))
               - epoch_us(rental_date)) // 86400000000 AS days_out
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN filed USING (film_id)
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)
), counts AS (
    SELECT name AS category_name, days_out,
           (sum(count(*)) OVER (PARTITION BY name ORDER BY days_out DESC))::BIGINT AS num_at_risk,
           count(return_date) AS num_returned
    FROM ages
    GROUP BY name, days_out
)
SELECT *,
       product(1 - num_returned / num_at_risk) OVER (PARTITION BY category_name ORDER BY days_out)
           AS share_still_out
FROM counts
WHERE num_returned > 0
