WITH versions AS (
    SELECT DISTINCT ticket_id, update_id, status, priority, sla_plan, timezone('UTC', exported_at) AS valid_from
    FROM {{standardized ticket_updates}} WHERE ticket_id IS NOT NULL),
changes AS (
    SELECT * FROM versions
    QUALIFY [status, priority, sla_plan] IS DISTINCT FROM
            lag([status, priority, sla_plan]) OVER (PARTITION BY ticket_id ORDER BY valid_from, update_id))
SELECT ticket_id, (row_number() OVER in_order)::INTEGER AS version_no, update_id, status, priority, sla_plan,
       valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY ticket_id ORDER BY valid_from, update_id)
