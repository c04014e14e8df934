SELECT address_id,
       count(*) FILTER (active = 1) AS num_active_customers,
       count(*) FILTER (active = 0) AS num_inactive_customers
FROM rental_customer
GROUP BY ALL
