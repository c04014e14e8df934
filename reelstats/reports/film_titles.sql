SELECT film_id, title AS film_title
FROM film
