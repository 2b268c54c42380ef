SELECT event_id, received_at, record_no,
       element ->> '$.s3.bucket.name' AS bucket,
       element ->> '$.s3.object.key' AS object_key,
       element ->> '$.s3.object.sequencer' AS sequencer,
       try_cast(element ->> '$.eventTime' AS TIMESTAMPTZ) AS written_at,
       CASE WHEN bucket IS NULL OR object_key IS NULL THEN 'invalid'
            WHEN starts_with(object_key, 'raw/') THEN 'process' ELSE 'skip' END AS action,
       CASE WHEN regexp_full_match(object_key, '([^%]|%[0-9A-Fa-f]{2})*')
            THEN coalesce(try(url_decode(replace(object_key, '+', ' '))), object_key) ELSE object_key END AS decoded_key
FROM (
    SELECT event_id, received_at, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER AS record_no
    FROM (SELECT *, json_extract(if(json_valid(payload), payload, 'null'), '$.Records[*]') AS elements
          FROM upload_events))
