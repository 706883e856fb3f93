SELECT row_number() OVER (ORDER BY last_updated, product_id) AS send_no, *, max(last_updated) OVER () AS new_mark
FROM products
WHERE last_updated > TIMESTAMP '2024-10-01'
