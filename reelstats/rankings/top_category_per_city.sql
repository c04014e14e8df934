SELECT city.city,
       name AS category_name,
       sum(epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600 AS total_rental_hours
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
JOIN rental_customer USING (customer_id)
JOIN address USING (address_id)
JOIN city USING (city_id)
GROUP BY city.city, name
QUALIFY row_number() OVER (
    PARTITION BY city.city ORDER BY total_rental_hours DESC NULLS FIRST, name NULLS LAST
) = 1
