WITH span AS (
    SELECT epoch_us(min(rental_date)) AS opens, epoch_us(max(rental_date)) AS closes FROM rental
), loans AS (
    SELECT inventory_id,
           epoch_us(rental_date) AS starts,
           least(epoch_us(return_date), (SELECT closes FROM span)) AS ends
    FROM rental
    WHERE rental_date IS NOT NULL
), steps AS (
    SELECT inventory_id, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step
    FROM loans
    WHERE ends > starts
), stretches AS (
    SELECT inventory_id,
           sum(step) OVER timeline AS num_out,
           lead(moment) OVER timeline - moment AS micros
    FROM steps
    WINDOW timeline AS (PARTITION BY inventory_id ORDER BY moment)
), covered AS (
    SELECT inventory_id, sum(micros) AS micros FROM stretches WHERE num_out > 0 GROUP BY ALL
), counted AS (
    SELECT inventory_id, count(*) AS num_loans FROM loans GROUP BY ALL
)
SELECT inventory_id,
       coalesce(num_loans, 0) AS num_rentals,
       coalesce(micros, 0) / 1e6 / 3600 AS hours_out,
       hours_out / (SELECT nullif(closes - opens, 0) / 1e6 / 3600 FROM span) AS utilization
FROM inventory
LEFT JOIN counted USING (inventory_id)
LEFT JOIN covered USING (inventory_id)
