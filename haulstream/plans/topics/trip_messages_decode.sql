-- uses: decoded_messages
SELECT msg_partition, msg_offset, msg_time, msg_key, schema_id, unnest(from_json(to_json(record), '{
    "gpsprovider": "VARCHAR", "bookingid": "VARCHAR", "markettype": "VARCHAR", "bookingid_date": "VARCHAR",
    "vehicle_no": "VARCHAR", "origin_location": "VARCHAR", "destination_location": "VARCHAR", "org_lat_lon": "VARCHAR",
    "des_lat_lon": "VARCHAR", "data_ping_time": "VARCHAR", "planned_eta": "VARCHAR", "current_location": "VARCHAR",
    "actual_eta": "VARCHAR", "curr_lat": "DOUBLE", "curr_lon": "DOUBLE", "ontime_flag": "VARCHAR",
    "delay_flag": "VARCHAR",
    "originlocation_code": "VARCHAR", "destinationlocation_code": "VARCHAR", "trip_start_date": "VARCHAR",
    "trip_end_date": "VARCHAR", "transportation_distance_in_km": "DOUBLE", "vehicletype": "VARCHAR",
    "driver_name": "VARCHAR", "driver_mobileno": "VARCHAR", "customerid": "VARCHAR", "supplierid": "VARCHAR",
    "material_shipped": "VARCHAR"}'))
FROM decoded_messages
WHERE subject = 'logistics_data-value' AND record IS NOT NULL
