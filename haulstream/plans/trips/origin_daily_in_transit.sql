-- uses: typed_trips
WITH bookings AS (
    SELECT origin, CAST(trip_start_date_at AS DATE) AS started,
           if(trip_end_date_at >= trip_start_date_at, CAST(trip_end_date_at AS DATE), NULL) AS ended
    FROM typed_trips
    WHERE bookingid IS NOT NULL AND trip_start_date_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY row_id DESC) = 1
), days AS (
    SELECT origin, started AS activity_date FROM bookings
    UNION
    SELECT origin, ended FROM bookings WHERE ended IS NOT NULL
)
SELECT days.*, count(*) FILTER (started = activity_date) AS started_count,
       count(*) FILTER (ended = activity_date) AS ended_count,
       count(*) FILTER (ended IS NULL OR ended > activity_date) AS in_transit
FROM days JOIN bookings ON days.origin IS NOT DISTINCT FROM bookings.origin AND started <= activity_date
GROUP BY ALL
