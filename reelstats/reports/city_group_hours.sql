WITH matches AS (
    SELECT name, city.city, epoch_us(return_date) - epoch_us(rental_date) AS micros
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
    JOIN rental_customer USING (customer_id)
    JOIN address USING (address_id)
    JOIN city USING (city_id)
), with_totals AS (
    SELECT *, sum(micros) OVER (PARTITION BY name) AS all_micros FROM matches
)
SELECT pattern || ' condition' AS condition,
       name AS category_name,
       sum(micros) / 1e6 / 3600 AS group_hours,
       all_micros / 1e6 / 3600 AS all_hours
FROM with_totals
JOIN (VALUES ('A%'), ('%-%')) AS patterns (pattern) ON city LIKE pattern
GROUP BY ALL
