SELECT *, (sum(tickets) OVER span)::BIGINT AS tickets_28d, (sum(breached) OVER span)::BIGINT AS breached_28d,
       breached_28d / tickets_28d AS breach_rate_28d
FROM (SELECT sla_plan, created_at::DATE AS created_day, count(*) AS tickets, sum(sla_breached)::BIGINT AS breached
      FROM {{processed}} WHERE created_at IS NOT NULL GROUP BY ALL)
WINDOW span AS (PARTITION BY sla_plan ORDER BY created_day RANGE INTERVAL 27 DAYS PRECEDING)
