-- uses: consumed_trips
SELECT origin_location AS origin, destination_location AS destination, count(*) AS total_trips,
       count(*) FILTER (status = 'Delayed') AS delayed_trips,
       delayed_trips / total_trips * 100 AS delay_intensity_percentage,
       avg(transportation_distance_in_km) AS average_distance
FROM consumed_trips
GROUP BY origin, destination
