SELECT pattern || ' condition' AS condition, customer_id, city.city
FROM rental_customer
JOIN address USING (address_id)
JOIN city USING (city_id)
JOIN (VALUES ('A%'), ('%-%')) AS patterns (pattern) ON city.city LIKE pattern
