SELECT rental_id, inventory_id, customer_id, rental_date, return_date
FROM rental
