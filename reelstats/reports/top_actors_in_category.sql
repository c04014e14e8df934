SELECT first_name, last_name, count(title) AS total_films
FROM category
JOIN film_category USING (category_id)
JOIN film USING (film_id)
JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
WHERE name = 'Children'
GROUP BY actor_id, first_name, last_name
QUALIFY dense_rank() OVER (ORDER BY total_films DESC) <= 3
