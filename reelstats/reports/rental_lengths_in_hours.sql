SELECT rental_id, (epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600 AS rental_hours
FROM rental
