-- uses: completed_trips, consumed_trips
WITH limits AS (
    SELECT origin_location, destination_location,
           list(transit ORDER BY transit)[(9 * count(*) + 9) // 10] AS limit_hours
    FROM completed_trips
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT bookingid, vehicle_no, msg_time,
       date_diff('microsecond', try_cast(trim(trip_start_date) AS TIMESTAMP),
           try_cast(trim(data_ping_time) AS TIMESTAMP)) / 3600e6 AS elapsed_hours,
       limit_hours
FROM consumed_trips JOIN limits USING (origin_location, destination_location), cell_rules
WHERE bookingid IS NOT NULL AND trip_start_date SIMILAR TO time_shape AND data_ping_time SIMILAR TO time_shape
    AND elapsed_hours > limit_hours
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY msg_time, msg_partition, msg_offset) = 1
