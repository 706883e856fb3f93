-- uses: typed_trips
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT origin, destination, count(*) AS trips, ceil(median(distance)) AS km
    FROM typed_trips
    WHERE distance > 0 AND origin <> destination
    GROUP BY ALL
), best AS (
    (SELECT 0 AS step, origin AS location_name, 0::DOUBLE AS total_km, 0 AS leg_count
     FROM legs GROUP BY origin ORDER BY sum(trips) DESC, origin LIMIT 1)
    UNION ALL
    SELECT step + 1, location_name, total_km, leg_count
    FROM (
        SELECT * FROM best
        UNION ALL
        SELECT step, destination, total_km + km, leg_count + 1 FROM best JOIN legs ON origin = location_name
    )
    WHERE step = (SELECT max(leg_count) FROM best)
    QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY total_km, leg_count) = 1
)
SELECT location_name, total_km, leg_count FROM best WHERE step = (SELECT max(step) FROM best)
