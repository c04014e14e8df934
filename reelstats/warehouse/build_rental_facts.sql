WITH payments AS (
    SELECT rental_id, count(*) AS num_payments, sum(amount) AS paid FROM payment GROUP BY ALL
)
SELECT rental_id,
       date_trunc('month', rental_date)::DATE AS rental_month,
       customer_id,
       film.film_id,
       city.city,
       (epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600 AS rental_hours,
       coalesce(num_payments, 0) AS num_payments,
       paid::DECIMAL(22, 2) AS paid
FROM rental
LEFT JOIN payments USING (rental_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN film ON film.film_id = inventory.film_id
LEFT JOIN rental_customer USING (customer_id)
LEFT JOIN address USING (address_id)
LEFT JOIN city USING (city_id)
