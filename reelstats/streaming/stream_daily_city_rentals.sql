SELECT city.city,
       rental_date::DATE AS rental_day,
       count(*) AS num_rentals,
       count(DISTINCT customer_id) AS num_customers
FROM rental
JOIN rental_customer USING (customer_id)
JOIN address USING (address_id)
JOIN city USING (city_id)
WHERE rental_date IS NOT NULL
GROUP BY ALL
