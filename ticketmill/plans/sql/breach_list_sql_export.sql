SELECT ticket_id, customer_id, region, created_at, resolution_time_hours, resolution_time_hours - 8 AS hours_over,
       resolution_summary
FROM {{processed}}
WHERE sla_plan = 'Platinum' AND sla_breached = 1
