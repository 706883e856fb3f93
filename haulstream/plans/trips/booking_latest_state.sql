-- uses: typed_trips
SELECT bookingid, row_id, vehicle_no, status, data_ping_time_at AS ping_time,
       count(*) OVER booking AS report_count, bool_or(delayed) OVER booking AS ever_delayed
FROM typed_trips
WHERE bookingid IS NOT NULL
WINDOW booking AS (PARTITION BY bookingid)
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY ping_time DESC NULLS LAST, row_id DESC) = 1
