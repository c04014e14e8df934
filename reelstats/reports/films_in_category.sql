SELECT film_id, title, count(*) AS num_links
FROM film
JOIN film_category USING (film_id)
JOIN category USING (category_id)
WHERE name = 'Children'
GROUP BY ALL
