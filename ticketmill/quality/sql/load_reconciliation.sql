SELECT files.object_key, files.upload_id, files.records, count(loaded.upload_id) AS loaded,
       count(loaded.upload_id) - count(region) AS regions_filled,
       count(loaded.upload_id) - count(resolution_summary) AS summaries_filled,
       count(loaded.upload_id) - count(resolution_time_hours) AS hours_filled,
       count(created_at) - count({{parsed_time created_at}}) AS times_lost
FROM (SELECT object_key, upload_id, len(records) AS records FROM {{split_uploads}} WHERE is_raw AND is_current) AS files
LEFT JOIN {{uploaded_tickets loadable}} AS loaded ON loaded.upload_id = files.upload_id
GROUP BY files.object_key, files.upload_id, files.records
