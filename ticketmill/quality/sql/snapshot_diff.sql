WITH newest AS (SELECT * EXCLUDE (update_id, exported_at, arrived_at) FROM {{newest_versions}}),
stored AS (
    SELECT ticket_id, list(DISTINCT cells) AS variants
    FROM (SELECT ticket_id, list_value(*COLUMNS(*)) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {{processed}}))
    GROUP BY ticket_id),
incoming AS (
    SELECT ticket_id, list_value(*COLUMNS(*)) AS cells,
           (SELECT list(column_name) FROM (DESCRIBE FROM {{processed}})) AS names
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{processed newest}}))
SELECT ticket_id,
       CASE WHEN variants IS NULL THEN 'added' WHEN len(variants) > 1 THEN 'ambiguous'
            WHEN cells IS DISTINCT FROM variants[1] THEN 'changed' ELSE 'unchanged' END AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
            list_filter(names, lambda name, place: cells[place] IS DISTINCT FROM variants[1][place]), ',')
                END AS changed_columns
FROM incoming LEFT JOIN stored USING (ticket_id)
