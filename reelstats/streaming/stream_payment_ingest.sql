SELECT DISTINCT payment_id, rental_id, amount, payment_date,
       CASE
           WHEN rental_id IS NULL THEN 'no_rental_id'
           WHEN amount IS NULL THEN 'no_amount'
           WHEN payment_date IS NULL THEN 'no_payment_date'
           ELSE 'accepted'
       END AS status
FROM payment
