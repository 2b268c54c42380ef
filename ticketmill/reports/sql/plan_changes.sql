WITH planned AS (
    SELECT customer_id, created_at, trim(sla_plan, ' ') AS plan,
           if(sla_breached = 1, epoch(created_at) + 3600 * {{plan_limit}}, NULL) AS breached_at
    FROM {{processed}}
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND trim(sla_plan, ' ') <> ''),
seen AS (
    SELECT *, plan AS sla_plan FROM planned
    QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY plan DESC, breached_at DESC NULLS LAST) = 1),
steps AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, lag(plan) OVER in_order AS from_plan, plan AS to_plan,
           coalesce({{plan_limit}}, 1e9) < coalesce(lag({{plan_limit}}) OVER in_order, 1e9) AS is_upgrade,
           lag(breached_at) OVER in_order < epoch(created_at) AS breached
    FROM seen
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at))
SELECT month_start, from_plan, to_plan, is_upgrade, count(*) AS moves, count(*) FILTER (breached) AS after_breach
FROM steps
WHERE from_plan <> to_plan
GROUP BY ALL
