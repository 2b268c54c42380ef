SELECT priority, list_max(list_filter([0, 1, 7, 30, 90], lambda days: days <= age_days)) AS from_days,
       count(*) AS tickets, avg(age_days) AS mean_age_days, min(created_at) AS oldest_at
FROM (SELECT *, (epoch(TIMESTAMP '2025-07-01') - epoch(created_at)) / 86400 AS age_days FROM {{standardized}})
WHERE resolution_time_hours IS NULL AND age_days >= 0
GROUP BY ALL
