-- One row per field of every registered schema. The branches are null unless the field is a union.
WITH declared AS (
    SELECT subject, CAST(entry_json ->> 'id' AS BIGINT) AS schema_id,
           version_no = max(version_no) OVER (PARTITION BY subject) AS is_latest,
           json_extract(entry_json ->> 'schema', '$.fields[*]') AS fields
    FROM schema_versions
), listed AS (
    SELECT * EXCLUDE (fields), len(fields) AS field_count, generate_subscripts(fields, 1) AS field_no,
           unnest(fields) AS field
    FROM declared
)
SELECT * EXCLUDE (field), field ->> 'name' AS name,
       list_position(json_extract_string(field, '$.type[*]'), 'null') - 1 AS null_branch,
       coalesce(json_extract_string(field, '$.type[*]')[2 - null_branch], field ->> 'type') AS kind
FROM listed
