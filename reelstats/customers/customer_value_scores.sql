WITH customers AS (
    SELECT customer_id,
           max(rental_date) AS last_rental_at,
           count(DISTINCT rental_id) AS num_rentals,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spent,
           count(*) OVER () AS n
    FROM rental_customer
    JOIN rental USING (customer_id)
    LEFT JOIN payment USING (rental_id)
    WHERE rental_date IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY last_rental_at) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY num_rentals) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS spending_score
FROM customers
