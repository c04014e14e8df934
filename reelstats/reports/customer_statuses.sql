SELECT customer_id, active, CASE active WHEN 1 THEN 'active' WHEN 0 THEN 'inactive' END AS status
FROM rental_customer
