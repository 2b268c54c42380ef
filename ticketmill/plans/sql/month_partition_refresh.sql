WITH newest AS {{newest_versions}},
fates AS (
    SELECT created_at, if(ticket_id IN (SELECT ticket_id FROM newest), 'removed', 'kept') AS fate FROM tickets
    UNION ALL
    SELECT created_at, 'added' FROM newest)
SELECT coalesce(strftime({{parsed_time created_at}}, '%Y-%m'), 'unknown') AS created_month,
       count(*) FILTER (fate <> 'added') AS rows_before, count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added, count(*) FILTER (fate <> 'removed') AS rows_after,
       bool_or(fate <> 'kept') AS rewritten
FROM fates
GROUP BY created_month
