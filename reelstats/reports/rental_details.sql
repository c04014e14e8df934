SELECT rental_id, customer_id, city.city, film_id, name AS category_name, count(*) AS num_links
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
JOIN film_category USING (film_id)
JOIN category USING (category_id)
JOIN rental_customer USING (customer_id)
JOIN address USING (address_id)
JOIN city USING (city_id)
GROUP BY ALL
