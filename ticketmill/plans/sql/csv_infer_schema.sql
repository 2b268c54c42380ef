WITH names AS (
    SELECT upload_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM {{split_uploads}} WHERE is_raw),
cells AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS value
    FROM {{upload_records}})
SELECT upload_id, names.column_no, column_name, {{narrowest_type}} AS data_type
FROM names LEFT JOIN cells USING (upload_id, column_no)
GROUP BY upload_id, names.column_no, column_name
