WITH months AS (
    SELECT name, date_trunc('month', payment_date)::DATE AS month, sum(amount) AS revenue
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
    WHERE amount IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.name AS category_name,
       this.month AS payment_month,
       this.revenue::DECIMAL(22, 2) AS revenue,
       (this.revenue - previous.revenue)::DECIMAL(22, 2) AS revenue_change,
       (sum(this.revenue) OVER (PARTITION BY this.name ORDER BY this.month))::DECIMAL(22, 2)
           AS running_revenue
FROM months AS this
LEFT JOIN months AS previous
    ON previous.name IS NOT DISTINCT FROM this.name
    AND previous.month + INTERVAL 1 MONTH = this.month
