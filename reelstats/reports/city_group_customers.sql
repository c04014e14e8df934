SELECT 'A% condition' AS condition, customer_id, city.city
FROM rental_customer
JOIN address USING (address_id)
JOIN city USING (city_id)
WHERE city.city LIKE 'A%'
