-- uses: polled_tables
SELECT price_date, upper(replace(category, 'ß', 'SS')) AS category, count(*) AS product_count,
       count(price) AS priced_count,
       count(*) FILTER (CAST(committed_at AS DATE) = price_date) AS changed_count,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM polled_tables
WHERE poll_no > 0
GROUP BY 1, 2
