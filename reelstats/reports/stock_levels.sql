SELECT film_id, count(*) AS num_copies
FROM inventory
GROUP BY ALL
