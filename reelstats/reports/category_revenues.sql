SELECT name AS category_name, count(*) AS num_payments, sum(amount)::DECIMAL(22, 2) AS revenue
FROM payment
JOIN rental USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
GROUP BY ALL
