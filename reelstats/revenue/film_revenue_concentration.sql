WITH films AS (
    SELECT film_id, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM film
    LEFT JOIN inventory USING (film_id)
    LEFT JOIN rental USING (inventory_id)
    LEFT JOIN payment USING (rental_id)
    GROUP BY film_id
)
SELECT film_id, revenue,
       row_number() OVER ranked AS revenue_position,
       (sum(revenue) OVER ranked)::DECIMAL(22, 2) AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share
FROM films
WINDOW ranked AS (ORDER BY revenue DESC, film_id)
