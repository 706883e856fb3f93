-- The view listed_products under the consumer's rules. printf rounds the exact binary value, ties to even.
SELECT * REPLACE (if(category = 'ELECTRONICS', CAST(printf('%.2f', price * 0.9::DOUBLE) AS DOUBLE), price) AS price)
FROM (SELECT * REPLACE (upper(replace(category, 'ß', 'SS')) AS category, price::DOUBLE::FLOAT::DOUBLE AS price)
    FROM listed_products)
