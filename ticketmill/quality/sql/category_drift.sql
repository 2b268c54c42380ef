WITH shares AS (
    SELECT column_name, month_start, value,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, month_start) AS share
    FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM {{standardized}}
          WHERE created_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        priority, status, channel, customer_segment, sla_plan, region, product_area, issue_type, platform,
        customer_sentiment))
    GROUP BY column_name, month_start, value),
paired AS (
    SELECT column_name, month_start, value, max(now) AS now, max(before) AS before
    FROM (SELECT column_name, month_start, value, share AS now, 0 AS before FROM shares
          UNION ALL
          SELECT column_name, (month_start + INTERVAL 1 MONTH)::DATE, value, 0, share FROM shares)
    GROUP BY ALL)
SELECT column_name, month_start, sum(abs(now - before)) / 2 AS distance, count(*) FILTER (before = 0) AS new_values
FROM paired
GROUP BY column_name, month_start
HAVING max(now) > 0 AND max(before) > 0
