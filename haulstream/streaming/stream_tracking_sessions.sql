-- uses: consumed_trips
WITH marked AS (
    SELECT *, msg_time > lag(msg_time)
               OVER (PARTITION BY vehicle_no ORDER BY msg_time) + INTERVAL 30 MINUTES AS after_silence
    FROM consumed_trips
    WHERE vehicle_no IS NOT NULL
)
SELECT vehicle_no, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS message_count,
       count(*) FILTER (NOT gps_valid) AS no_fix_count
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY vehicle_no ORDER BY msg_time) AS session_no
    FROM marked)
GROUP BY vehicle_no, session_no
