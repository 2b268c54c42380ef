SELECT *, max(created_at) OVER (in_order RANGE BETWEEN UNBOUNDED PRECEDING
       AND INTERVAL 1 SECOND PRECEDING) AS previous_at,
       count(*) OVER (in_order RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_7d,
       prior_7d > 0 AS is_repeat
FROM (SELECT DISTINCT ticket_id, customer_id, product_area, created_at FROM {{processed}})
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id, product_area ORDER BY created_at)
