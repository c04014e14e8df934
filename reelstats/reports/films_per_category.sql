SELECT name, count(*) AS num_films
FROM category
JOIN film_category USING (category_id)
GROUP BY ALL
ORDER BY num_films DESC, name NULLS LAST
