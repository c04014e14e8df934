WITH open_or_recent AS (
    SELECT customer_id
    FROM rental
    WHERE return_date IS NULL
       OR rental_date >= (SELECT max(rental_date) FROM rental) - INTERVAL 365 DAY
),
erased AS (
    SELECT *
    FROM rental_customer
    ANTI JOIN rental_change USING (customer_id)
    ANTI JOIN open_or_recent USING (customer_id)
    WHERE active = 0
),
remaining AS (
    SELECT * FROM rental_customer ANTI JOIN erased USING (customer_id)
)
SELECT 'rental_customer' AS table_name, customer_id AS row_id, 'removed' AS action
FROM erased
UNION ALL
SELECT 'address', address_id, 'removed'
FROM address
SEMI JOIN erased USING (address_id)
ANTI JOIN remaining USING (address_id)
UNION ALL
SELECT 'rental', rental_id, 'unlinked'
FROM rental
SEMI JOIN erased USING (customer_id)
