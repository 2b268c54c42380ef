SELECT upload_id, files.object_key, timezone('UTC', uploaded_at) AS uploaded_at, count(received_at) AS notifications,
       timezone('UTC', min(received_at)) AS first_received_at, notifications = 0 AS missed
FROM upload_files AS files
LEFT JOIN {{notification_records}}
  ON action = 'process' AND decoded_key = files.object_key
 AND epoch_us(received_at) - epoch_us(uploaded_at) BETWEEN 0 AND 900000000
WHERE starts_with(files.object_key, 'raw/')
GROUP BY upload_id, files.object_key, uploaded_at
