SELECT grouping(region, customer_segment, priority, channel)::INTEGER AS rolled_up, region, customer_segment, priority,
       channel,
       count(*) AS tickets, count(DISTINCT customer_id) AS customers, sum(is_resolved)::BIGINT AS resolved,
       sum(sla_breached)::BIGINT AS breached, avg({{timed_hours}}) AS mean_hours, avg({{rating}}) AS mean_csat
FROM {{processed}}
GROUP BY CUBE (region, customer_segment, priority, channel)
HAVING count(*) > 0
