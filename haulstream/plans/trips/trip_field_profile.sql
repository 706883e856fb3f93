-- uses: cell_rules
WITH cells AS (
    SELECT field_name, cell, cell IS NULL OR cell IN missing_tokens AS missing,
           NOT missing AND cell <> 'Unknown' AS is_value,
           CASE WHEN field_name IN ('curr_lat', 'curr_lon', 'transportation_distance_in_km')
                THEN (cell SIMILAR TO number_shape AND isfinite(try_cast(cell AS DOUBLE))) IS TRUE
                WHEN field_name IN ('org_lat_lon', 'des_lat_lon')
                THEN (cell SIMILAR TO (number_shape || ',' || number_shape)
                      AND abs(try_cast(split_part(cell, ',', 1) AS DOUBLE)) <= 90
                      AND abs(try_cast(split_part(cell, ',', 2) AS DOUBLE)) <= 180) IS TRUE
                WHEN field_name IN ('bookingid_date', 'data_ping_time', 'planned_eta', 'actual_eta', 'trip_start_date',
                    'trip_end_date')
                THEN cell SIMILAR TO time_shape AND try_cast(trim(cell) AS TIMESTAMP) IS NOT NULL END AS readable
    FROM trips_raw UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id, dispatch_note)))),
    cell_rules
)
SELECT field_name, count(*) FILTER (missing) AS missing_cells, count(*) FILTER (cell = 'Unknown') AS sentinel_cells,
       count(*) FILTER (is_value) AS value_cells, count(DISTINCT cell) FILTER (is_value) AS distinct_values,
       CAST(max(length(cell)) FILTER (is_value) AS INTEGER) AS max_chars,
       if(count(readable) > 0, count(*) FILTER (is_value AND NOT readable), NULL) AS invalid_cells
FROM cells
GROUP BY field_name
