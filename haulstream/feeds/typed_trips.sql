-- uses: stored_trips
-- Stored trips with their times (*_at) and points (*_point, as [latitude, longitude]) read, and some short names.
SELECT stored_trips.*, origin_location AS origin, destination_location AS destination,
       transportation_distance_in_km AS distance, status = 'Delayed' AS delayed,
       [if(cell SIMILAR TO time_shape, try_cast(trim(cell) AS TIMESTAMP), NULL)
        FOR cell IN [COLUMNS(['data_ping_time', 'planned_eta', 'actual_eta', 'trip_start_date', 'trip_end_date'])]][1]
            AS "\0_at",
       [point FOR point IN [try_cast(string_split(cell, ',') AS DOUBLE[])
                            FOR cell IN [COLUMNS(['org_lat_lon', 'des_lat_lon'])]
                            IF cell SIMILAR TO (number_shape || ',' || number_shape)]
        IF abs(point[1]) <= 90 AND abs(point[2]) <= 180][1] AS "\0_point",
       if(curr_lat <> 0 AND curr_lon <> 0 AND abs(curr_lat) <= 90 AND abs(curr_lon) <= 180, [curr_lat, curr_lon],
           NULL) AS here
FROM stored_trips, cell_rules
