SELECT rental_id,
       ((epoch_us(return_date) - epoch_us(rental_date)) * 0.000001)::DECIMAL(18, 6)
           AS rental_seconds
FROM rental
