SELECT rental_id, customer_id,
       count(payment_id) AS num_payments,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_paid
FROM rental
LEFT JOIN payment USING (rental_id)
WHERE return_date IS NOT NULL
GROUP BY ALL
HAVING net_paid <= 0
