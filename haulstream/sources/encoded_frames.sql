-- uses: schema_fields
-- The rows of the view wire_values (subject, a map of texts as record, and a unique key), with their frame as hex.
WITH fields AS (
    SELECT wire_values.* EXCLUDE (record), schema_id, field_no, kind, null_branch, record[name] AS value,
           CAST(CASE WHEN kind = 'string' THEN strlen(value) WHEN kind IN ('int', 'long')
               THEN CAST(value AS BIGINT) END AS HUGEINT) AS number,
           if(number >= 0, 2 * number, -2 * number - 1) AS zigzag,
           CASE kind WHEN 'float' THEN printf('%08x', value::DOUBLE::FLOAT::BIT::UINTEGER)
                     WHEN 'double' THEN printf('%016x', value::DOUBLE::BIT::UBIGINT) END AS big_endian
    FROM wire_values JOIN schema_fields USING (subject)
    WHERE is_latest
), pieces AS (
    SELECT * EXCLUDE (kind, null_branch, value, number, zigzag, big_endian), concat(
        '0' || 2 * if(value IS NULL, null_branch, 1 - null_branch),
        array_to_string([
            printf('%02x', CAST((zigzag >> shift) % 128 + if(zigzag >> shift > 127, 128, 0) AS INTEGER))
            FOR shift IN range(0, 64, 7) IF shift = 0 OR zigzag >> shift > 0], ''),
        if(kind = 'string', lower(hex(encode(value))), ''),
        array_to_string(list_reverse(regexp_extract_all(big_endian, '..')), '')) AS piece
    FROM fields
)
SELECT * EXCLUDE (schema_id, field_no, piece),
       printf('00%08x', min(schema_id)) || string_agg(piece, '' ORDER BY field_no) AS value_hex
FROM pieces
GROUP BY ALL
