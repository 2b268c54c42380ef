SELECT sla_plan, count(*) AS tickets, sum(is_resolved)::BIGINT AS resolved, sum(sla_breached)::BIGINT AS breached,
       avg(sla_breached) AS breach_rate
FROM {{processed}}
GROUP BY sla_plan
