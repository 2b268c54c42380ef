WITH newest AS {{newest_versions}},
both_tables AS (
    SELECT 'processed_merged' AS table_name, * FROM tickets ANTI JOIN newest USING (ticket_id)
    UNION ALL BY NAME
    SELECT 'processed_merged' AS table_name, * FROM newest
    UNION ALL BY NAME
    SELECT 'processed_appended' AS table_name, * FROM {{uploaded_tickets is_raw AND loadable}})
SELECT table_name, sla_plan, count(*) AS tickets, count(DISTINCT ticket_id) AS ticket_ids,
       sum(is_resolved)::BIGINT AS resolved, sum(sla_breached)::BIGINT AS breached
FROM {{processed both_tables}}
GROUP BY ALL
