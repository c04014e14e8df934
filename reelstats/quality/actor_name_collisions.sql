WITH spelled AS (
    SELECT *,
           trim(regexp_replace(
               lower(nfc_normalize(coalesce(first_name, '') || ' ' || coalesce(last_name, ''))),
               ' +', ' ', 'g'), ' ') AS plain_name
    FROM actor
)
SELECT actor_id,
       min(actor_id) OVER (PARTITION BY plain_name) AS group_id,
       count(*) OVER (PARTITION BY plain_name) AS group_size,
       count(*) OVER (PARTITION BY first_name, last_name) AS num_identical
FROM spelled
WHERE plain_name <> ''
QUALIFY group_size > 1
