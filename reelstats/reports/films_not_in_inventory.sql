SELECT film_id, title
FROM film
ANTI JOIN inventory USING (film_id)
