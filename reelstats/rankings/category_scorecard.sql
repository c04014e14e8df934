WITH films AS (
    SELECT DISTINCT name, film_id
    FROM film_category
    JOIN category USING (category_id)
    JOIN film USING (film_id)
), paid AS (
    SELECT rental_id, sum(amount) AS amount FROM payment GROUP BY ALL
)
SELECT names.name AS category_name,
       count(DISTINCT film_id) AS num_films,
       count(film_id) FILTER (inventory_id IS NULL) AS num_unstocked,
       count(DISTINCT inventory_id) AS num_copies,
       count(rental_id) AS num_rentals,
       count(DISTINCT customer_id) AS num_customers,
       coalesce(sum(epoch_us(return_date) - epoch_us(rental_date)), 0) / 1e6 / 3600 AS rental_hours,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT name FROM category) AS names
LEFT JOIN films ON films.name IS NOT DISTINCT FROM names.name
LEFT JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
LEFT JOIN paid USING (rental_id)
GROUP BY names.name
