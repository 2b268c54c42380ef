SELECT ticket_id, update_id, timezone('UTC', exported_at) AS exported_at, sla_plan,
       coalesce(resolution_time_hours, (epoch_us(exported_at) - epoch_us(created_at)) / 3600e6) AS elapsed_hours,
       resolution_time_hours IS NULL AS still_open
FROM {{standardized ticket_updates}}
WHERE ticket_id IS NOT NULL AND elapsed_hours > {{plan_limit}}
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at, update_id) = 1
