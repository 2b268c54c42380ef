SELECT *,
       if(status = 'Resolved', 1, 0) AS is_resolved,
       if(resolution_time_hours > {{plan_limit}}, 1, 0) AS sla_breached,
       CASE customer_sentiment WHEN 'Negative' THEN -1 WHEN 'Positive' THEN 1 ELSE 0 END AS sentiment_score,
       CASE WHEN csat_score <= 2 THEN 'Detractor' WHEN csat_score = 3 THEN 'Neutral' ELSE 'Promoter' END AS csat_bucket,
       CASE WHEN resolution_time_hours = 0 THEN 'Unresolved'
            WHEN resolution_time_hours <= 4 THEN 'Fast'
            WHEN resolution_time_hours <= 24 THEN 'Normal'
            WHEN resolution_time_hours <= 72 THEN 'Slow'
            ELSE 'Very Slow' END AS resolution_speed
FROM (
    SELECT * EXCLUDE (initial_message, agent_first_reply) REPLACE (
        coalesce(resolution_time_hours, 0) AS resolution_time_hours,
        coalesce(resolution_summary, 'Pending') AS resolution_summary)
    FROM {{standardized $source}})
