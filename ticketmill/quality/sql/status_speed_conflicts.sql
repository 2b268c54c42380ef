SELECT status, resolution_speed, summary_pending, count(*) AS tickets,
       max(is_resolved) + (resolution_speed <> 'Unresolved')::INTEGER + (NOT summary_pending)::INTEGER IN (1,
           2) AS conflicting
FROM (SELECT *, resolution_summary = 'Pending' AS summary_pending FROM {{processed}})
GROUP BY status, resolution_speed, summary_pending
