-- uses: typed_trips
SELECT row_id,
       CASE WHEN distance IS NULL THEN 'absent' WHEN distance > 3 * route_median_km THEN 'too_long'
            WHEN distance < route_median_km / 3 THEN 'too_short' END AS finding,
       distance AS distance_km, route_median_km
FROM typed_trips
JOIN (
    SELECT origin, destination, median(distance) AS route_median_km
    FROM typed_trips
    WHERE distance > 0
    GROUP BY origin, destination
    HAVING count(*) >= 5
) USING (origin, destination)
WHERE finding IS NOT NULL
