-- uses: trip_wire_records
SELECT row_id, vehicle_no AS msg_key, 'logistics_data-value' AS subject,
       CAST(to_json(trip_wire_records) AS MAP(VARCHAR, VARCHAR)) AS record
FROM trip_wire_records
