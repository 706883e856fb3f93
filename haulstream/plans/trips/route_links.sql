-- uses: typed_trips
-- The routes of which both ends are known.
SELECT origin, destination, count(*) AS trips FROM typed_trips WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
