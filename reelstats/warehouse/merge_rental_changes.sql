WITH deciding AS (
    SELECT DISTINCT ON (rental_id) * FROM rental_change ORDER BY rental_id, change_id DESC
)
SELECT rental_id, inventory_id, customer_id, rental_date, return_date
FROM rental
ANTI JOIN deciding USING (rental_id)
UNION ALL
SELECT rental_id, inventory_id, customer_id, rental_date, return_date
FROM deciding
WHERE op <> 'delete'
