WITH foreign_keys (child_table, parent_table) AS (
    VALUES
        ('film_category', 'category'),
        ('film_category', 'film'),
        ('film_actor', 'actor'),
        ('film_actor', 'film'),
        ('inventory', 'film'),
        ('rental', 'inventory'),
        ('rental', 'rental_customer'),
        ('payment', 'rental'),
        ('rental_customer', 'address'),
        ('address', 'city')
), children (child, parent, id) AS (
    SELECT 'film_category', 'category', category_id FROM film_category UNION ALL
    SELECT 'film_category', 'film', film_id FROM film_category UNION ALL
    SELECT 'film_actor', 'actor', actor_id FROM film_actor UNION ALL
    SELECT 'film_actor', 'film', film_id FROM film_actor UNION ALL
    SELECT 'inventory', 'film', film_id FROM inventory UNION ALL
    SELECT 'rental', 'inventory', inventory_id FROM rental UNION ALL
    SELECT 'rental', 'rental_customer', customer_id FROM rental UNION ALL
    SELECT 'payment', 'rental', rental_id FROM payment UNION ALL
    SELECT 'rental_customer', 'address', address_id FROM rental_customer UNION ALL
    SELECT 'address', 'city', city_id FROM address
), parents (parent, id) AS (
    SELECT 'category', category_id FROM category UNION ALL
    SELECT 'film', film_id FROM film UNION ALL
    SELECT 'actor', actor_id FROM actor UNION ALL
    SELECT 'inventory', inventory_id FROM inventory UNION ALL
    SELECT 'rental_customer', customer_id FROM rental_customer UNION ALL
    SELECT 'rental', rental_id FROM rental UNION ALL
    SELECT 'address', address_id FROM address UNION ALL
    SELECT 'city', city_id FROM city
)
SELECT child_table, parent_table,
       (SELECT count(*) FROM children
        WHERE child = child_table AND parent = parent_table) AS num_rows,
       (SELECT count(*) FROM children
        WHERE child = child_table AND parent = parent_table AND id IS NULL) AS num_null,
       (SELECT count(id) FROM children ANTI JOIN parents USING (parent, id)
        WHERE child = child_table AND parent = parent_table) AS num_orphans,
       (SELECT count(*) FROM parents WHERE parent = parent_table)
           - (SELECT count(DISTINCT id) FROM children SEMI JOIN parents USING (parent, id)
              WHERE child = child_table AND parent = parent_table) AS num_unused_parents
FROM foreign_keys
