SELECT object_key, count(upload_id) AS uploads, count(sequencer) AS deliveries, count(DISTINCT sequencer) AS notified,
       CASE WHEN uploads = 0 THEN 'no_file' WHEN notified < uploads THEN 'missed'
            WHEN notified > uploads THEN 'surplus' ELSE 'ok' END AS verdict
FROM (
    SELECT object_key, upload_id FROM upload_files WHERE starts_with(object_key, 'raw/')
    UNION ALL BY NAME
    SELECT decoded_key AS object_key, sequencer FROM {{notification_records}} WHERE action = 'process'
           AND sequencer IS NOT NULL)
GROUP BY object_key
