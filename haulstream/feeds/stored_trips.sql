-- uses: trip_wire_records
-- The trip export as the store holds it.
SELECT row_id,
       nullif(COLUMNS(['gpsprovider', 'bookingid', 'markettype', 'bookingid_date', 'vehicle_no', 'origin_location',
                       'destination_location', 'org_lat_lon', 'des_lat_lon', 'data_ping_time', 'planned_eta',
                       'current_location', 'actual_eta']), 'Unknown'),
       if(curr_lat = 0 AND curr_lon = 0, NULL, COLUMNS(['curr_lat', 'curr_lon'])),
       nullif(COLUMNS(['ontime_flag', 'delay_flag', 'originlocation_code', 'destinationlocation_code',
                       'trip_start_date', 'trip_end_date']), 'Unknown'),
       transportation_distance_in_km,
       nullif(COLUMNS(['vehicletype', 'driver_name', 'driver_mobileno', 'customerid', 'supplierid',
           'material_shipped']), 'Unknown'),
       curr_lat <> 0 OR curr_lon <> 0 AS gps_valid,
       CASE WHEN ontime_flag = 'G' THEN 'On Time' WHEN delay_flag = 'R' THEN 'Delayed' ELSE 'Unknown' END AS status
FROM trip_wire_records
