WITH baselines AS (
    SELECT *, coalesce(sum(tickets) OVER before, 0) AS total, coalesce(sum(tickets * tickets) OVER before, 0) AS squares
    FROM (SELECT product_area, created_at::DATE AS created_day, count(*) AS tickets
          FROM {{processed}} WHERE created_at IS NOT NULL AND product_area IS NOT NULL GROUP BY ALL)
    WINDOW before AS (PARTITION BY product_area ORDER BY created_day
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT product_area, created_day, tickets, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE created_day BETWEEN '2024-01-29' AND '2025-06-30' AND tickets >= 5 AND 28 * tickets > total
  AND (28 * tickets - total) * (28 * tickets - total) > 9 * (28 * squares - total * total)
