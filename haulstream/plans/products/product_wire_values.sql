-- uses: polled_changes
SELECT poll_no, product_id, 'product_updates-value' AS subject,
       CAST(to_json(polled_changes) AS MAP(VARCHAR, VARCHAR)) AS record
FROM polled_changes
