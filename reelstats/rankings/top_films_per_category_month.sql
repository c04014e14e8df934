WITH filed AS (
    SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)
), counts AS (
    SELECT name AS category_name, date_trunc('month', rental_date)::DATE AS rental_month,
           film_id, title, count(*) AS num_rentals
    FROM rental
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN filed USING (film_id)
    WHERE rental_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       dense_rank() OVER (PARTITION BY category_name, rental_month ORDER BY num_rentals DESC)
           AS film_rank
FROM counts
QUALIFY film_rank <= 3
