WITH totals AS (SELECT count(*)::HUGEINT AS all_tickets, sum(sla_breached) AS all_breached FROM {{processed}}),
patterns AS (
    SELECT priority, channel, sla_plan, region, product_area, issue_type, count(*) AS tickets,
           sum(sla_breached)::BIGINT AS breached,
           6 - bit_count(grouping(priority, channel, sla_plan, region, product_area, issue_type)) AS fixed
    FROM {{processed}}
    GROUP BY CUBE (priority, channel, sla_plan, region, product_area, issue_type))
SELECT patterns.* EXCLUDE (fixed), (breached / tickets) / (all_breached / all_tickets) AS lift
FROM patterns JOIN totals ON tickets * 100 >= all_tickets AND 2 * breached * all_tickets >= 3 * tickets * all_breached
WHERE all_breached > 0 AND fixed BETWEEN 1 AND 3
  AND fixed = list_count([priority, channel, sla_plan, region, product_area, issue_type])
