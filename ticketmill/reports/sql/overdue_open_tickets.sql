SELECT ticket_id, customer_id, sla_plan, created_at,
       date_diff('second', created_at, TIMESTAMP '2025-07-01') / 3600 - {{plan_limit}} AS hours_over,
       rank() OVER (PARTITION BY sla_plan ORDER BY created_at) AS queue_rank
FROM {{standardized}}
WHERE resolution_time_hours IS NULL AND hours_over > 0
