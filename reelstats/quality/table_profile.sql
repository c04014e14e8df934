WITH counts (table_name, column_name, num_rows, num_values, num_distinct) AS (
    SELECT 'category', 'category_id', count(*), count(category_id), count(DISTINCT category_id)
    FROM category UNION ALL
    SELECT 'category', 'name', count(*), count(name), count(DISTINCT name)
    FROM category UNION ALL
    SELECT 'film', 'film_id', count(*), count(film_id), count(DISTINCT film_id)
    FROM film UNION ALL
    SELECT 'film', 'title', count(*), count(title), count(DISTINCT title)
    FROM film UNION ALL
    SELECT 'film', 'description', count(*), count(description), count(DISTINCT description)
    FROM film UNION ALL
    SELECT 'film', 'rental_duration', count(*), count(rental_duration),
           count(DISTINCT rental_duration)
    FROM film UNION ALL
    SELECT 'film_category', 'film_id', count(*), count(film_id), count(DISTINCT film_id)
    FROM film_category UNION ALL
    SELECT 'film_category', 'category_id', count(*), count(category_id), count(DISTINCT category_id)
    FROM film_category UNION ALL
    SELECT 'actor', 'actor_id', count(*), count(actor_id), count(DISTINCT actor_id)
    FROM actor UNION ALL
    SELECT 'actor', 'first_name', count(*), count(first_name), count(DISTINCT first_name)
    FROM actor UNION ALL
    SELECT 'actor', 'last_name', count(*), count(last_name), count(DISTINCT last_name)
    FROM actor UNION ALL
    SELECT 'film_actor', 'actor_id', count(*), count(actor_id), count(DISTINCT actor_id)
    FROM film_actor UNION ALL
    SELECT 'film_actor', 'film_id', count(*), count(film_id), count(DISTINCT film_id)
    FROM film_actor UNION ALL
    SELECT 'inventory', 'inventory_id', count(*), count(inventory_id), count(DISTINCT inventory_id)
    FROM inventory UNION ALL
    SELECT 'inventory', 'film_id', count(*), count(film_id), count(DISTINCT film_id)
    FROM inventory UNION ALL
    SELECT 'rental', 'rental_id', count(*), count(rental_id), count(DISTINCT rental_id)
    FROM rental UNION ALL
    SELECT 'rental', 'inventory_id', count(*), count(inventory_id), count(DISTINCT inventory_id)
    FROM rental UNION ALL
    SELECT 'rental', 'customer_id', count(*), count(customer_id), count(DISTINCT customer_id)
    FROM rental UNION ALL
    SELECT 'rental', 'rental_date', count(*), count(rental_date), count(DISTINCT rental_date)
    FROM rental UNION ALL
    SELECT 'rental', 'return_date', count(*), count(return_date), count(DISTINCT return_date)
    FROM rental UNION ALL
    SELECT 'payment', 'payment_id', count(*), count(payment_id), count(DISTINCT payment_id)
    FROM payment UNION ALL
    SELECT 'payment', 'rental_id', count(*), count(rental_id), count(DISTINCT rental_id)
    FROM payment UNION ALL
    SELECT 'payment', 'amount', count(*), count(amount), count(DISTINCT amount)
    FROM payment UNION ALL
    SELECT 'payment', 'payment_date', count(*), count(payment_date), count(DISTINCT payment_date)
    FROM payment UNION ALL
    SELECT 'rental_customer', 'customer_id', count(*), count(customer_id),
           count(DISTINCT customer_id)
    FROM rental_customer UNION ALL
    SELECT 'rental_customer', 'address_id', count(*), count(address_id), count(DISTINCT address_id)
    FROM rental_customer UNION ALL
    SELECT 'rental_customer', 'active', count(*), count(active), count(DISTINCT active)
    FROM rental_customer UNION ALL
    SELECT 'address', 'address_id', count(*), count(address_id), count(DISTINCT address_id)
    FROM address UNION ALL
    SELECT 'address', 'city_id', count(*), count(city_id), count(DISTINCT city_id)
    FROM address UNION ALL
    SELECT 'city', 'city_id', count(*), count(city_id), count(DISTINCT city_id)
    FROM city UNION ALL
    SELECT 'city', 'city', count(*), count(city), count(DISTINCT city)
    FROM city
)
SELECT table_name, column_name, num_rows, num_rows - num_values AS num_nulls, num_distinct
FROM counts
