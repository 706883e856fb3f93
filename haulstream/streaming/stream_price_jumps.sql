-- uses: product_versions
SELECT *, (new_price - old_price) / old_price * 100 AS change_pct
FROM (
    SELECT product_id, last_updated AS changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY last_updated) AS old_price, price AS new_price
    FROM product_versions
)
WHERE old_price > 0 AND (new_price >= 1.5 * old_price OR new_price <= 0.5 * old_price)
