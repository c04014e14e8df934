WITH recent AS (
    SELECT DISTINCT customer_id, true AS is_renting
    FROM rental
    WHERE rental_date + INTERVAL 90 DAY >= (SELECT max(rental_date) FROM rental)
)
SELECT city.city,
       count(*) AS num_customers,
       count(*) FILTER (active = 1 AND is_renting IS NULL) AS num_active_dormant,
       count(*) FILTER (active = 0 AND is_renting) AS num_inactive_renting
FROM rental_customer
JOIN address USING (address_id)
JOIN city USING (city_id)
LEFT JOIN recent USING (customer_id)
GROUP BY ALL
