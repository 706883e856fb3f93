-- uses: completed_trips
-- The last completed report of each vehicle and booking.
SELECT *
FROM completed_trips
WHERE vehicle_no IS NOT NULL AND bookingid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_no, bookingid ORDER BY row_id DESC) = 1
