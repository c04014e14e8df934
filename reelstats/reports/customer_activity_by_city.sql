SELECT city.city,
       count(*) FILTER (active = 1) AS num_active_customers,
       count(*) FILTER (active = 0) AS num_inactive_customers
FROM rental_customer
JOIN address USING (address_id)
JOIN city USING (city_id)
GROUP BY ALL
ORDER BY num_inactive_customers DESC, city.city NULLS LAST
