SELECT name AS category_name,
       city.city,
       count(*) AS num_rentals,
       sum(epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600 AS rental_hours
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
JOIN rental_customer USING (customer_id)
JOIN address USING (address_id)
JOIN city USING (city_id)
GROUP BY ALL
