WITH names AS (
    SELECT upload_id, column_name, list_position(header, column_name) AS column_no
    FROM (SELECT upload_id, header, unnest(list_distinct(header)) AS column_name
          FROM {{split_uploads}} WHERE is_raw AND is_current AND loadable)),
cells AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS value
    FROM {{upload_records}})
SELECT column_name, {{narrowest_type}} AS data_type, count(DISTINCT upload_id) AS file_count,
       count(value) AS filled_values, count({{as_double value}}) AS numeric_values
FROM names LEFT JOIN cells USING (upload_id, column_no)
GROUP BY column_name
