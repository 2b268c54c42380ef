-- The records of the uploads that meet a condition, as `header` and `fields` and in the declared schema.
SELECT * REPLACE (
    {{as_double resolution_time_hours}} AS resolution_time_hours,
    {{as_int reopened}} AS reopened,
    {{as_int csat_score}} AS csat_score,
    {{as_int extra_col}} AS extra_col)
FROM (
    SELECT upload_id, object_key, header, fields,
           {{field ticket_id}} AS ticket_id, {{field created_at}} AS created_at, {{field priority}} AS priority,
           {{field status}} AS status, {{field channel}} AS channel, {{field customer_id}} AS customer_id,
           {{field customer_segment}} AS customer_segment, {{field sla_plan}} AS sla_plan, {{field region}} AS region,
           {{field product_area}} AS product_area, {{field issue_type}} AS issue_type, {{field platform}} AS platform,
           {{field resolution_time_hours}} AS resolution_time_hours, {{field reopened}} AS reopened,
           {{field resolution_summary}} AS resolution_summary, {{field csat_score}} AS csat_score,
           {{field customer_sentiment}} AS customer_sentiment, {{field initial_message}} AS initial_message,
           {{field agent_first_reply}} AS agent_first_reply, {{field extra_col}} AS extra_col
    FROM {{upload_records}}
    WHERE $source)
