WITH dated AS (
    SELECT customer_id,
           date_trunc('month', rental_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM rental
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS num_customers,
       num_customers / cohort_size AS retention
FROM dated
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
