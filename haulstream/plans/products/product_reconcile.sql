-- uses: product_versions
SELECT product_id,
       CASE WHEN logged.product_id IS NULL THEN 'not_in_log'
            WHEN products.product_id IS NULL THEN 'not_in_table'
            WHEN products.last_updated > logged.last_updated THEN 'log_behind'
            WHEN products.last_updated < logged.last_updated THEN 'log_ahead'
            WHEN (products.product_name = logged.product_name AND products.category = logged.category
                  AND products.last_updated = logged.last_updated
                  AND products.price::DOUBLE::FLOAT::DOUBLE = logged.price) IS NOT TRUE
                      THEN 'values_differ' END AS finding,
       products.last_updated AS table_updated, logged.last_updated AS log_updated
FROM products
FULL JOIN (SELECT * FROM product_versions QUALIFY row_number()
    OVER (PARTITION BY product_id ORDER BY last_updated DESC) = 1) AS logged
USING (product_id)
WHERE finding IS NOT NULL
