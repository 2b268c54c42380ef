SELECT sla_plan, priority, count(*) AS timed, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours
FROM (SELECT *, {{timed_hours}} AS hours FROM {{processed}})
WHERE hours IS NOT NULL
GROUP BY sla_plan, priority
