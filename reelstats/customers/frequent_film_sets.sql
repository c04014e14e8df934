WITH RECURSIVE contents AS (
    SELECT DISTINCT customer_id, rental_date, film_id
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), occurrences AS (
    SELECT customer_id, rental_date, [film_id] AS film_ids FROM contents
    UNION ALL
    SELECT customer_id, rental_date, list_append(film_ids, film_id)
    FROM occurrences
    JOIN contents USING (customer_id, rental_date)
    WHERE film_id > film_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY film_ids, film_id) >= 5
)
SELECT film_ids, len(film_ids)::INTEGER AS set_size, count(*) AS num_baskets
FROM occurrences
WHERE len(film_ids) > 1
GROUP BY film_ids
