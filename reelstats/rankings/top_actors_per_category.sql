SELECT name AS category_name, actor_id, first_name, last_name,
       count(title) AS total_films,
       dense_rank() OVER (PARTITION BY name ORDER BY total_films DESC) AS actor_rank
FROM category
JOIN film_category USING (category_id)
JOIN film USING (film_id)
JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
GROUP BY name, actor_id, first_name, last_name
QUALIFY actor_rank <= 3
