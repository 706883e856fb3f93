-- uses: cell_rules
-- The accepted rows of the trip export, as the producer sends them.
WITH cells AS (
    SELECT row_id, [if(cell IN missing_tokens, NULL, cell)
               FOR cell IN [COLUMNS(trips_raw.* EXCLUDE (row_id, dispatch_note))]][1]
    FROM trips_raw, cell_rules
), numbers AS (
    SELECT row_id, [if(cell SIMILAR TO number_shape AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE),
               NULL)
                    FOR cell IN [COLUMNS(['curr_lat', 'curr_lon', 'transportation_distance_in_km'])]][1]
    FROM cells, cell_rules
)
SELECT row_id,
       coalesce(COLUMNS(['gpsprovider', 'bookingid', 'markettype', 'bookingid_date', 'vehicle_no', 'origin_location',
                         'destination_location', 'org_lat_lon', 'des_lat_lon', 'data_ping_time', 'planned_eta',
                         'current_location']), 'Unknown'),
       actual_eta, coalesce(numbers.curr_lat, 0) AS curr_lat, coalesce(numbers.curr_lon, 0) AS curr_lon,
       ontime_flag, delay_flag, coalesce(COLUMNS(['originlocation_code', 'destinationlocation_code']), 'Unknown'),
       trip_start_date, trip_end_date, numbers.transportation_distance_in_km, vehicletype, driver_name, driver_mobileno,
       coalesce(COLUMNS(['customerid', 'supplierid', 'material_shipped']), 'Unknown')
FROM cells JOIN numbers USING (row_id)
WHERE trip_start_date IS NOT NULL
