-- uses: polled_tables
-- The rows without a null at each poll, with its mark: the newest time in the table at any earlier poll.
SELECT *, replace(strftime(last_updated, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS wire_time
FROM (SELECT *, max(last_updated) OVER (ORDER BY poll_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM polled_tables)
WHERE product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND last_updated IS NOT NULL
