WITH stays AS (
    SELECT * FROM (SELECT DISTINCT ticket_id, exported_at, update_id, status FROM {{standardized ticket_updates}})
    WHERE ticket_id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY exported_at, update_id)),
moves AS (
    SELECT ticket_id, status AS from_status, lead(status) OVER in_order AS to_status,
           (lead(epoch_us(exported_at)) OVER in_order - epoch_us(exported_at)) / 3600e6 AS wait
    FROM stays WINDOW in_order AS (PARTITION BY ticket_id ORDER BY exported_at, update_id))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT ticket_id) AS tickets,
       avg(wait) AS mean_wait_hours, max(wait) AS max_wait_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
