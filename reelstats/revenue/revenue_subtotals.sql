WITH located AS (
    SELECT film_id, city.city, amount
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN rental_customer USING (customer_id)
    JOIN address USING (address_id)
    JOIN city USING (city_id)
), links AS (
    SELECT film_id, name FROM film_category JOIN category USING (category_id)
), counted AS (
    SELECT 'category_city' AS grain, name, city, amount FROM located JOIN links USING (film_id)
    UNION ALL
    SELECT 'category', name, NULL, amount FROM located JOIN links USING (film_id)
    UNION ALL
    SELECT 'city', NULL, city, amount FROM located SEMI JOIN links USING (film_id)
    UNION ALL
    SELECT 'all', NULL, NULL, amount FROM located SEMI JOIN links USING (film_id)
)
SELECT grain, name AS category_name, city,
       count(*) AS num_payments, sum(amount)::DECIMAL(22, 2) AS revenue
FROM counted
GROUP BY ALL
