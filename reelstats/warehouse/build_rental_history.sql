WITH versions AS (
    SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, '' AS op FROM rental
    UNION ALL BY NAME
    SELECT DISTINCT * FROM rental_change
),
started AS (
    SELECT *, row_number() OVER in_order AS version_number, max(changed_at) OVER in_order AS valid_from
    FROM versions
    WINDOW in_order AS (PARTITION BY rental_id ORDER BY change_id NULLS FIRST)
)
SELECT
    rental_id,
    version_number,
    change_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY rental_id ORDER BY version_number) AS valid_to,
    op = 'delete' AS is_deleted,
    if(op = 'delete', NULL, inventory_id) AS inventory_id,
    if(op = 'delete', NULL, customer_id) AS customer_id,
    if(op = 'delete', NULL, rental_date) AS rental_date,
    if(op = 'delete', NULL, return_date) AS return_date
FROM started
