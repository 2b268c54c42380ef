SELECT object_key, sequencer, timezone('UTC', min(received_at)) AS first_received_at, count(*) AS deliveries
FROM {{notification_records}}
WHERE action = 'process' AND sequencer IS NOT NULL
GROUP BY object_key, sequencer
