-- uses: stored_trips, consumed_trips
SELECT supplierid, count(*) AS total_trips, count(msg_offset) AS live_trips,
       count(*) FILTER (status = 'Delayed') AS delayed_count,
       avg(transportation_distance_in_km) AS avg_distance, min(transportation_distance_in_km) AS min_distance,
       max(transportation_distance_in_km) AS max_distance
FROM (SELECT * FROM stored_trips UNION ALL BY NAME SELECT * FROM consumed_trips)
GROUP BY supplierid
