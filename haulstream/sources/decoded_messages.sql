-- uses: all_messages, schema_fields
-- Each message once, with its record as a map of texts, or with the reason why it has none.
-- The recursion takes one field per step off the front of the body, which it holds as hex digits.
WITH RECURSIVE framed AS (
    SELECT *, lower(hex(msg_value)) AS value_hex,
           CASE WHEN value_hex SIMILAR TO '00.{8}.*' THEN CAST('0x' || value_hex[3:10] AS BIGINT) END AS schema_id
    FROM (SELECT DISTINCT * FROM all_messages)
), reading AS (
    SELECT subject, msg_partition, msg_offset, schema_id, 0 AS fields_read, false AS complete,
           value_hex[11:] AS rest, CAST(map() AS MAP(VARCHAR, VARCHAR)) AS record
    FROM framed
    UNION ALL
    SELECT subject, msg_partition, msg_offset, schema_id, field_no, field_no = field_count,
           body[length(varint) + digits + 1:], map_concat(record, map([name], [value]))
    FROM (
        SELECT *, body[length(varint) + 1:length(varint) + digits] AS payload,
               '0x' || array_to_string(list_reverse(regexp_extract_all(payload[:16], '..')), '') AS big_endian,
               CASE WHEN NOT present THEN NULL
                    WHEN kind = 'string' THEN try(decode(unhex(payload)))
                    WHEN kind = 'long' THEN CAST(number AS VARCHAR)
                    WHEN kind = 'int' THEN CAST(try_cast(number AS INTEGER) AS VARCHAR)
                    WHEN kind = 'boolean' AND payload IN ('00', '01') THEN CAST(payload = '01' AS VARCHAR)
                    WHEN kind = 'float' THEN try(big_endian::UINTEGER::BIT::FLOAT::DOUBLE::VARCHAR)
                    WHEN kind = 'double' THEN try(big_endian::UBIGINT::BIT::DOUBLE::VARCHAR) END AS value
        FROM (
            SELECT *, try_cast(if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS BIGINT) AS number,
                   CASE WHEN NOT present THEN 0 WHEN kind = 'string'
                       THEN 2 * CAST(try_cast(number AS UINTEGER) AS BIGINT)
                        WHEN kind = 'boolean' THEN 2 WHEN kind = 'float' THEN 8 WHEN kind = 'double' THEN 16
                        ELSE 0 END AS digits
            FROM (
                SELECT *, list_sum(list_transform(regexp_extract_all(varint, '..'),
                              lambda byte, place: CAST(CAST('0x' || byte AS INTEGER) % 128
                                  AS HUGEINT) << (7 * place - 7))) AS zigzag
                FROM (
                    SELECT *, null_branch IS NULL OR rest[:2] <> '0' || 2 * null_branch AS present,
                           if(null_branch IS NULL, rest, rest[3:]) AS body,
                           if(present AND kind IN ('string', 'int', 'long'),
                              regexp_extract(body, '^([89a-f].){0,9}[0-7].'), '') AS varint
                    FROM reading JOIN schema_fields USING (subject, schema_id)
                    WHERE field_no = fields_read + 1 AND (null_branch IS NULL OR rest[:2] IN ('00', '02'))
                )
            )
        )
    )
    WHERE length(payload) = digits AND (value IS NOT NULL OR NOT present)
)
SELECT framed.*, record,
       CASE WHEN msg_value IS NULL OR record IS NOT NULL THEN NULL
            WHEN length(value_hex) < 10 THEN 'too_short'
            WHEN framed.schema_id IS NULL THEN 'bad_magic'
            WHEN framed.schema_id NOT IN (SELECT schema_id FROM schema_fields WHERE subject = framed.subject)
                THEN 'unknown_schema'
            ELSE 'bad_body' END AS reason
FROM framed LEFT JOIN (SELECT * FROM reading WHERE complete) USING (subject, msg_partition, msg_offset)
