SELECT inventory_id, film_id
FROM inventory
ANTI JOIN film USING (film_id)
