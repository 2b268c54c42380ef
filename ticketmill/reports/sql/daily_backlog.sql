WITH spans AS (
    SELECT priority, created_at::DATE AS opens,
           CASE WHEN resolution_time_hours > 0
                THEN (created_at + to_seconds(round(least(resolution_time_hours, 1e8) * 3600)))::DATE END AS closes,
           count(*) AS n
    FROM {{processed}}
    WHERE created_at IS NOT NULL AND resolution_time_hours >= 0 AND isfinite(resolution_time_hours)
    GROUP BY ALL)
SELECT priority, calendar_day, sum(if(opens = calendar_day, n, 0))::BIGINT AS opened,
       sum(if(closes = calendar_day, n, 0))::BIGINT AS closed,
       sum(if(opens <= calendar_day AND (closes IS NULL OR closes > calendar_day), n, 0))::BIGINT AS backlog
FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS calendar_day
      FROM spans)
GROUP BY priority, calendar_day
