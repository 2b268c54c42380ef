SELECT event_id, record_no, bucket, object_key, action FROM {{notification_records}}
UNION ALL
SELECT event_id, 0, NULL, NULL, 'unreadable'
FROM (SELECT event_id, if(json_valid(payload), payload, 'null') AS message FROM upload_events)
WHERE json_type(message) <> 'OBJECT' OR json_type(message, '$.Records') NOT IN ('ARRAY', 'NULL')
