SELECT a.rental_id AS rental_id_a,
       b.rental_id AS rental_id_b,
       a.inventory_id,
       (epoch_us(least(a.return_date, b.return_date))
           - epoch_us(greatest(a.rental_date, b.rental_date))) / 1e6 / 3600 AS overlap_hours
FROM rental AS a
JOIN rental AS b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE a.rental_date < a.return_date AND b.rental_date < b.return_date
  AND a.rental_date < b.return_date AND b.rental_date < a.return_date
