WITH observed AS (
    SELECT priority, {{timed_hours}} AS ended_at,
           CASE WHEN resolution_time_hours IS NULL AND created_at < TIMESTAMP '2025-07-01'
                THEN date_diff('second', created_at, TIMESTAMP '2025-07-01') / 3600 ELSE ended_at END AS duration
    FROM {{standardized}}),
factors AS (
    SELECT priority, duration, count(*) AS n,
           1 - count(ended_at) / sum(count(*)) OVER (PARTITION BY priority ORDER BY duration DESC) AS factor
    FROM observed WHERE duration IS NOT NULL GROUP BY priority, duration)
SELECT priority, horizon_hours, sum(if(duration > horizon_hours, n, 0))::BIGINT AS at_risk,
       product(if(duration > horizon_hours, 1, factor)) AS open_share
FROM (SELECT *, unnest([4, 8, 24, 48, 72]) AS horizon_hours FROM factors)
GROUP BY priority, horizon_hours
