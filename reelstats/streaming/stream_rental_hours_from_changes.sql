WITH deciding AS (
    SELECT DISTINCT ON (rental_id) * FROM rental_change ORDER BY rental_id, change_id DESC
), changed_rentals AS (
    SELECT inventory_id, customer_id, rental_date, return_date
    FROM rental
    ANTI JOIN deciding USING (rental_id)
    UNION ALL
    SELECT inventory_id, customer_id, rental_date, return_date FROM deciding WHERE op <> 'delete'
)
SELECT pattern || ' condition' AS condition,
       name AS category_name,
       count(*) AS num_rentals,
       sum(epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600 AS total_rental_hours
FROM changed_rentals
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
JOIN rental_customer USING (customer_id)
JOIN address USING (address_id)
JOIN city USING (city_id)
JOIN (VALUES ('A%'), ('%-%')) AS patterns (pattern) ON city.city LIKE pattern
GROUP BY pattern, name
