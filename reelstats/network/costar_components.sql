WITH RECURSIVE castings AS (
    SELECT DISTINCT actor_id, film_id
    FROM film_actor
    JOIN actor USING (actor_id)
    JOIN film USING (film_id)
), costars AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS costar_id
    FROM castings AS a
    JOIN castings AS b USING (film_id)
), reached (origin, actor_id) AS (
    -- Only an actor without a smaller co-star can be the smallest of a component.
    SELECT actor_id, actor_id
    FROM actor
    ANTI JOIN (SELECT actor_id FROM costars WHERE costar_id < actor_id) USING (actor_id)
    UNION
    SELECT origin, costar_id FROM reached JOIN costars USING (actor_id)
)
SELECT actor_id,
       min(origin) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM reached
GROUP BY actor_id
