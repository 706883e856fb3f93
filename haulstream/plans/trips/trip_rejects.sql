-- uses: stored_trips
SELECT row_id, bookingid, supplierid, trip_start_date, 'missing:trip_start_date' AS reason
FROM trips_raw ANTI JOIN stored_trips USING (row_id)
