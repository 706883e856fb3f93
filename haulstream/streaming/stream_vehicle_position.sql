-- uses: consumed_trips
WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_no ORDER BY msg_time, msg_partition, msg_offset) AS report_no
    FROM consumed_trips
    WHERE vehicle_no IS NOT NULL
)
SELECT vehicle_no, latest.report_no AS message_count, latest.msg_time AS last_seen, latest.bookingid, latest.status,
       fix.msg_time AS fix_time, fix.curr_lat, fix.curr_lon
FROM (SELECT DISTINCT ON (vehicle_no) * FROM reports ORDER BY report_no DESC) AS latest
LEFT JOIN (SELECT DISTINCT ON (vehicle_no) * FROM reports WHERE gps_valid ORDER BY report_no DESC)
    AS fix USING (vehicle_no)
