WITH placed AS (
    SELECT *, CASE WHEN NOT starts_with(object_key, 'raw/') THEN 'outside'
                   WHEN row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) > 1
                       THEN 'replaced'
                   WHEN content = '' THEN 'empty' END AS set_aside
    FROM upload_files),
compared AS (
    SELECT *, first(upload_id) OVER (PARTITION BY set_aside, content ORDER BY uploaded_at, upload_id) AS original
    FROM placed)
SELECT upload_id, object_key, strlen(content) AS size_bytes,
       coalesce(set_aside, if(original = upload_id, 'current', 'copy')) AS verdict,
       if(verdict = 'copy', original, NULL) AS copy_of
FROM compared
