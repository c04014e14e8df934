WITH castings AS (
    SELECT DISTINCT actor_id, film_id
    FROM film_actor
    JOIN actor USING (actor_id)
    JOIN film USING (film_id)
), rented AS (
    SELECT film_id, count(*) AS times FROM rental JOIN inventory USING (inventory_id) GROUP BY ALL
)
SELECT a.actor_id AS actor_id_a,
       b.actor_id AS actor_id_b,
       count(*) AS num_films,
       coalesce(sum(times), 0)::BIGINT AS num_rentals
FROM castings AS a
JOIN castings AS b USING (film_id)
LEFT JOIN rented USING (film_id)
WHERE a.actor_id < b.actor_id
GROUP BY ALL
HAVING num_films >= 2
