WITH headers AS (
    SELECT *, list_filter(list_transform(declared, lambda name: list_position(header, name)),
           lambda place: place > 0) AS places
    FROM (SELECT *, (SELECT list(column_name) FROM (DESCRIBE tickets)) AS declared FROM {{split_uploads}} WHERE is_raw))
SELECT upload_id, object_key, len(header)::INTEGER AS column_count,
       coalesce(array_to_string(list_filter(declared, lambda name: name NOT IN header), ','), '') AS missing_columns,
       coalesce(array_to_string(list_filter(header, lambda name: name NOT IN declared), ','), '') AS unknown_columns,
       places <> list_sort(places) AS reordered, loadable
FROM headers
