-- uses: consumed_trips
WITH grouped AS (
    SELECT report,
           CASE report WHEN 'supplier' THEN supplierid WHEN 'route' THEN origin_location ELSE markettype END AS name,
           if(report = 'route', destination_location, NULL) AS destination,
           count(*) AS total_trips, count(*) FILTER (status = 'Delayed') AS delayed_trips,
           avg(transportation_distance_in_km) AS mean, min(transportation_distance_in_km) AS min_distance,
           max(transportation_distance_in_km) AS max_distance
    FROM consumed_trips, (VALUES ('supplier'), ('route'), ('fleet')) AS reports (report)
    GROUP BY ALL
), measured AS (
    SELECT *, delayed_trips / total_trips * 100 AS delay_pct,
           if(report = 'fleet', CAST(printf('%.2f', mean) AS DOUBLE), mean) AS avg_distance
    FROM grouped
)
SELECT report, CAST(row_number() OVER ranking AS INTEGER) AS rank_no,
       if(report = 'fleet', coalesce(name, 'Unknown'), name) AS group_name, destination, total_trips, delayed_trips,
       delay_pct, avg_distance, min_distance, max_distance
FROM measured
WINDOW ranking AS (PARTITION BY report ORDER BY if(report = 'route', delay_pct, avg_distance) DESC NULLS LAST,
                   name NULLS FIRST, destination NULLS FIRST)
QUALIFY rank_no <= if(report = 'fleet', 10, 100)
