-- uses: typed_trips
SELECT CAST(row_number() OVER (ORDER BY avg_distance_km DESC NULLS LAST, markettype NULLS FIRST) AS INTEGER) AS rank_no,
       coalesce(markettype, 'Unknown') AS market_type, * EXCLUDE (markettype)
FROM (
    SELECT markettype, CAST(printf('%.2f', avg(distance)) AS DOUBLE) AS avg_distance_km, count(*) AS trip_count,
           min(distance) AS min_distance, max(distance) AS max_distance
    FROM typed_trips
    GROUP BY markettype
)
QUALIFY rank_no <= 10
