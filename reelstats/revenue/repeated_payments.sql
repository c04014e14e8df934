SELECT rental_id, amount,
       count(*) AS num_rows,
       count(DISTINCT payment_id) AS num_payment_ids,
       (sum(amount) - amount)::DECIMAL(22, 2) AS surplus
FROM payment
WHERE rental_id IS NOT NULL AND amount > 0
GROUP BY rental_id, amount
HAVING num_rows > 1
