WITH marked AS (
    SELECT customer_id, rental_date,
           rental_date > lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date)
               + INTERVAL 72 HOUR AS opens
    FROM rental
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY rental_date) AS session
    FROM marked
)
SELECT customer_id,
       min(rental_date) AS session_start,
       max(rental_date) AS session_end,
       count(*) AS num_rentals
FROM numbered
GROUP BY customer_id, session
