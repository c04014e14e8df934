WITH loans AS (
    SELECT rental_date::DATE AS started, return_date::DATE AS returned
    FROM rental
    WHERE rental_date IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)
), calendar AS (
    SELECT unnest(generate_series(min(started), max(started), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM loans
)
SELECT calendar_day,
       (SELECT count(*) FROM loans WHERE started = calendar_day) AS num_started,
       (SELECT count(*) FROM loans WHERE returned = calendar_day) AS num_returned,
       (SELECT count(*)
        FROM loans
        WHERE started <= calendar_day AND coalesce(returned, 'infinity') > calendar_day) AS num_out
FROM calendar
