SELECT rental.rental_id, payment_id, amount,
       (epoch_us(payment_date) - epoch_us(rental_date)) / 1e6 AS delay_seconds
FROM rental
LEFT JOIN (SELECT DISTINCT * FROM payment) AS payments
    ON payments.rental_id = rental.rental_id
    AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 24 HOUR
WHERE rental_date IS NOT NULL
