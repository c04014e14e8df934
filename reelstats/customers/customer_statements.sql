SELECT payment_id, customer_id,
       row_number() OVER lines AS line_number,
       payment_date, amount,
       (sum(coalesce(amount, 0)) OVER lines)::DECIMAL(22, 2) AS running_total
FROM (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment)
JOIN rental USING (rental_id)
WHERE payment_date IS NOT NULL AND customer_id IS NOT NULL
WINDOW lines AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
