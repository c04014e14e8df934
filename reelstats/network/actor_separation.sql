WITH RECURSIVE castings AS (
    SELECT DISTINCT actor_id, film_id
    FROM film_actor
    JOIN actor USING (actor_id)
    JOIN film USING (film_id)
), reached (actor_id, degrees) USING KEY (actor_id) AS (
    (SELECT actor_id, 0 FROM castings GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT costar.actor_id, degrees + 1
    FROM reached
    JOIN castings AS own USING (actor_id)
    JOIN castings AS costar USING (film_id)
    WHERE costar.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, degrees
FROM actor
LEFT JOIN reached USING (actor_id)
