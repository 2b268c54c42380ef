SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at, timezone('UTC', arrived_at) AS arrived_at)
FROM {{processed ticket_updates}}
