SELECT date_trunc('hour', created_at) AS hour_start, sla_plan, count(*) AS tickets,
       sum(is_resolved)::BIGINT AS resolved, sum(sla_breached)::BIGINT AS breached
FROM {{processed}}
WHERE created_at IS NOT NULL
GROUP BY hour_start, sla_plan
