-- Every upload with its `header` and its `records`, each a list of unquoted fields.
SELECT * EXCLUDE (lines),
       list_transform(coalesce(lines[1], []), lambda name: lower(name)) AS header,
       lines[2:] AS records,
       list_has_all(header, ['created_at', 'priority', 'status', 'channel', 'customer_segment', 'sla_plan', 'region',
                             'product_area', 'issue_type', 'platform', 'resolution_time_hours', 'resolution_summary',
                             'csat_score', 'customer_sentiment']) AS loadable
FROM (
    SELECT upload_id, object_key,
           starts_with(object_key, 'raw/') AS is_raw,
           row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1 AS is_current,
           list_transform(
               list_filter(
                   regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                       '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                   lambda line: line <> ''),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                   lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS lines
    FROM upload_files)
