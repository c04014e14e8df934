SELECT actor_id,
       count(title) AS total_films,
       dense_rank() OVER (ORDER BY total_films DESC) AS actor_rank
FROM film_actor
JOIN film USING (film_id)
JOIN actor USING (actor_id)
GROUP BY actor_id
