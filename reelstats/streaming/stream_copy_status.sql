SELECT inventory_id,
       count(*) OVER (PARTITION BY inventory_id) AS num_rentals,
       rental_id AS last_rental_id,
       customer_id AS last_customer_id,
       rental_date AS last_rental_at,
       return_date IS NULL AS is_out
FROM rental
WHERE inventory_id IS NOT NULL AND rental_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
