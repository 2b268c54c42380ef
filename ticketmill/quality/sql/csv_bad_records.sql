WITH texts AS (
    SELECT *, {{field resolution_time_hours}} AS hours,
           [{{field reopened}}, {{field csat_score}}, {{field extra_col}}] AS wholes
    FROM {{upload_records}} WHERE is_raw AND is_current AND loadable)
SELECT upload_id, record_no, object_key, len(fields)::INTEGER AS field_count,
       CASE WHEN len(fields) < len(header) THEN 'short'
            WHEN len(fields) > len(header) THEN 'long'
            WHEN hours IS NOT NULL AND {{as_double hours}} IS NULL
              OR list_count(list_transform(wholes, lambda whole: {{as_int whole}})) < list_count(wholes)
                  THEN 'bad_number' END AS reason
FROM texts
WHERE reason IS NOT NULL
