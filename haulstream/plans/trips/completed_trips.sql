-- uses: typed_trips
-- The trips that end after they start.
SELECT *, trip_start_date_at AS start_time, trip_end_date_at AS end_time,
       date_diff('microsecond', start_time, end_time) / 3600e6 AS transit
FROM typed_trips
WHERE trip_end_date_at > trip_start_date_at
