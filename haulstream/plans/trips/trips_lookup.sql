-- uses: stored_trips
SELECT 1 AS request_no, * FROM stored_trips WHERE status = 'Delayed'
UNION ALL
SELECT 2, * FROM stored_trips WHERE vehicle_no = 'HIRED0000'
UNION ALL
SELECT 3, * FROM stored_trips WHERE status = 'Delayed' AND vehicle_no = 'HIRED0000' AND gps_valid
UNION ALL
SELECT 4, * FROM stored_trips WHERE status = 'Unknown' AND gps_valid
