SELECT customer_id, count(*) AS tickets, sum(is_resolved)::BIGINT AS resolved, sum(sla_breached)::BIGINT AS breached,
       count(*) FILTER (reopened = 1) AS reopened, avg({{rating}}) AS mean_csat, min(created_at) AS first_at,
       max(created_at) AS last_at,
       first(sla_plan ORDER BY created_at DESC, sla_plan DESC) FILTER (created_at IS NOT NULL
           AND sla_plan IS NOT NULL) AS latest_plan
FROM {{processed}}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
