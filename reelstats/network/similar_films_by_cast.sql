WITH castings AS (
    SELECT actor_id, film_id, count(*) OVER (PARTITION BY film_id) AS cast_size
    FROM film_actor
    JOIN actor USING (actor_id)
    JOIN film USING (film_id)
    GROUP BY actor_id, film_id
    QUALIFY cast_size >= 3
)
SELECT a.film_id AS film_id_a,
       b.film_id AS film_id_b,
       count(*) AS num_shared,
       num_shared / (a.cast_size + b.cast_size - num_shared) AS similarity
FROM castings AS a
JOIN castings AS b USING (actor_id)
WHERE a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.cast_size, b.cast_size
HAVING 10 * num_shared >= 7 * (a.cast_size + b.cast_size - num_shared)
