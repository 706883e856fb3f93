-- uses: completed_trips
SELECT origin, destination, count(*) AS trip_count, quantile_cont(transit, 0.5) AS p50_hours,
       quantile_cont(transit, 0.9) AS p90_hours, max(transit) AS max_hours
FROM completed_trips
GROUP BY origin, destination
