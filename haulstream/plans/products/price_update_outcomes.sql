-- uses: polled_changes
WITH polls AS (SELECT DISTINCT poll_no, price_date FROM polled_tables)
SELECT update_id, product_id, CAST(committed_at AS DATE) AS commit_date,
       CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN lead(update_id) OVER (PARTITION BY product_id, commit_date ORDER BY committed_at, update_id) IS NOT NULL
            THEN 'overwritten'
            WHEN (poll_no, product_id) IN (SELECT (poll_no, product_id) FROM polled_changes) THEN 'sent'
            WHEN (poll_no, product_id) IN (SELECT (poll_no, product_id) FROM complete_polled_rows) THEN 'behind_mark'
            ELSE 'incomplete' END AS outcome
FROM price_updates LEFT JOIN polls ON price_date = CAST(committed_at AS DATE)
