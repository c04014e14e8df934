WITH visits AS (
    SELECT DISTINCT customer_id, rental_date::DATE AS day
    FROM rental
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM visits
)
SELECT calendar_day,
       count(DISTINCT customer_id) FILTER (day = calendar_day) AS customers_1d,
       count(DISTINCT customer_id) FILTER (day > calendar_day - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM calendar
LEFT JOIN visits ON day <= calendar_day AND day > calendar_day - 28
GROUP BY calendar_day
