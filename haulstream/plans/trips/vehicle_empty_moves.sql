-- uses: vehicle_runs
SELECT vehicle_no, count(*) AS run_count, count(*) FILTER (moved) AS empty_moves,
       coalesce(sum(2 * 6371 * asin(sqrt(sin(radians(loaded[1] - unloaded[1]) / 2) ^ 2
           + cos(radians(loaded[1])) * cos(radians(unloaded[1])) * sin(radians(loaded[2] - unloaded[2]) / 2) ^ 2)))
           FILTER (moved), 0) AS empty_km
FROM (
    SELECT vehicle_no, lag(destination) OVER timeline <> origin AS moved,
           lag(des_lat_lon_point) OVER timeline AS unloaded, org_lat_lon_point AS loaded
    FROM vehicle_runs
    WINDOW timeline AS (PARTITION BY vehicle_no ORDER BY start_time, row_id)
)
GROUP BY vehicle_no
