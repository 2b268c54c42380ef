WITH newest AS {{newest_versions}},
merged AS (
    SELECT * FROM tickets ANTI JOIN newest USING (ticket_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (exported_at, arrived_at) FROM newest)
SELECT * EXCLUDE (update_id), update_id FROM {{processed merged}}
