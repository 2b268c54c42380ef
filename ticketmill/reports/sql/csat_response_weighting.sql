WITH RECURSIVE raked AS (
    SELECT 0 AS step, customer_segment, channel, region, count(*) AS tickets, count({{rating}}) AS rated,
           avg({{rating}}) AS mean_csat, 1::DOUBLE AS weight
    FROM {{processed}} GROUP BY customer_segment, channel, region HAVING rated > 0
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, weight * sum(tickets) OVER margin / sum(weight * rated) OVER margin AS weight)
    FROM raked WHERE step < 60
    WINDOW margin AS (PARTITION BY [customer_segment, channel, region][step % 3 + 1]))
SELECT * EXCLUDE (step) FROM raked WHERE step = 60
