-- uses: product_versions
SELECT product_id, min(last_updated) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       category, price, count(*) AS version_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated)
            - row_number() OVER (PARTITION BY product_id, category, price ORDER BY last_updated) AS period_no
    FROM product_versions
)
GROUP BY product_id, category, price, period_no
