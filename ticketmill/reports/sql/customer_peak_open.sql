WITH counted AS (
    SELECT customer_id, created_at, resolution_time_hours AS hours FROM {{processed}}
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND hours >= 0 AND isfinite(hours)),
levels AS (
    SELECT *, (sum(change) OVER (PARTITION BY customer_id ORDER BY moment))::BIGINT AS level
    FROM (SELECT customer_id, created_at AS moment, 1 AS change FROM counted
          UNION ALL
          SELECT customer_id, created_at + to_seconds(greatest(round(least(hours, 1e8) * 3600), 1)), -1 FROM counted
          WHERE hours > 0))
SELECT customer_id, count(*) FILTER (change = 1) AS tickets, max(level) AS peak_open,
       first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
GROUP BY customer_id
