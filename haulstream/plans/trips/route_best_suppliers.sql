-- uses: typed_trips
SELECT origin, destination,
       CAST(row_number() OVER (PARTITION BY origin, destination ORDER BY delay_pct, total_trips DESC,
           supplierid) AS INTEGER) AS rank_no,
       supplierid, total_trips, delay_pct, route_delay_pct
FROM (
    SELECT origin, destination, supplierid, count(*) AS total_trips, count(*) FILTER (delayed) AS delayed_trips,
           delayed_trips / total_trips * 100 AS delay_pct,
           sum(delayed_trips) OVER route / sum(total_trips) OVER route * 100 AS route_delay_pct
    FROM typed_trips
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY origin, destination, supplierid
    WINDOW route AS (PARTITION BY origin, destination)
)
WHERE supplierid IS NOT NULL AND total_trips >= 5
QUALIFY rank_no <= 3
