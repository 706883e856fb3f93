-- uses: typed_trips
SELECT CAST(row_number() OVER (ORDER BY excess DESC, origin NULLS FIRST, destination NULLS FIRST) AS INTEGER)
           AS rank_no, * EXCLUDE (excess)
FROM (
    SELECT origin, destination, count(*) AS total_trips, count(*) FILTER (delayed) AS delayed_trips,
           total_trips * (sum(delayed_trips) OVER () / sum(total_trips) OVER ()) AS expected_delays,
           delayed_trips * sum(total_trips) OVER () - total_trips * sum(delayed_trips) OVER () AS excess
    FROM typed_trips
    GROUP BY origin, destination
)
WHERE excess > 0
QUALIFY rank_no <= 100
