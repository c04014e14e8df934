SELECT rental_id, 'unknown_copy' AS reason FROM rental ANTI JOIN inventory USING (inventory_id)
UNION ALL
SELECT rental_id, 'unknown_customer' FROM rental ANTI JOIN rental_customer USING (customer_id)
UNION ALL
SELECT rental_id, 'no_rental_date' FROM rental WHERE rental_date IS NULL
UNION ALL
SELECT rental_id, 'returned_before_rented' FROM rental WHERE return_date < rental_date
