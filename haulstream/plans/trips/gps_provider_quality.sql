-- uses: typed_trips
SELECT gpsprovider, count(*) AS trip_count, count(*) FILTER (NOT gps_valid) AS no_fix,
       count(*) FILTER (curr_lat = 0 OR curr_lon = 0) AS half_fix,
       count(*) FILTER (curr_lat <> 0 AND curr_lon <> 0 AND here IS NULL) AS out_of_range,
       count(here) AS usable, (trip_count - no_fix) / trip_count * 100 AS gps_valid_pct
FROM typed_trips
GROUP BY gpsprovider
