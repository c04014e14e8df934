WITH renters AS (
    SELECT DISTINCT customer_id, film_id
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
)
SELECT a.film_id,
       (row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id))::INTEGER
           AS list_position,
       b.film_id AS other_film_id,
       count(*) AS num_shared
FROM renters AS a
JOIN renters AS b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
GROUP BY a.film_id, b.film_id
HAVING num_shared >= 3
QUALIFY list_position <= 5
