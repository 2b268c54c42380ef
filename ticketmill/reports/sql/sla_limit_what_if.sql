SELECT sla_plan, limit_hours, count(*) AS tickets, count(*) FILTER (resolution_time_hours > limit_hours) AS breached,
       breached / count(*) AS breach_rate, breached - sum(sla_breached)::BIGINT AS breach_change
FROM (SELECT *, unnest([4, 8, 24, 48, 72]) AS limit_hours FROM {{processed}})
WHERE {{plan_limit}} IS NOT NULL
GROUP BY sla_plan, limit_hours
