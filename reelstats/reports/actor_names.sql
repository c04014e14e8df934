SELECT actor_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS actor_name
FROM actor
