WITH known AS (
    SELECT *, epoch(created_at)::BIGINT AS created FROM {{processed}}
    WHERE customer_id IS NOT NULL AND product_area IS NOT NULL AND created_at IS NOT NULL),
resolutions AS (
    SELECT customer_id, product_area, ticket_id, created_at, count(*) FILTER (reopened = 1) > 0 AS reopened,
           max(CASE WHEN resolution_time_hours > 0 AND resolution_time_hours < 10000 * 366 * 24
                    THEN created + round(resolution_time_hours * 3600)::BIGINT END) AS closed
    FROM known WHERE is_resolved = 1 GROUP BY ALL),
judged AS (
    SELECT *, closed + 7 * 86400 <= epoch(TIMESTAMP '2025-07-01') AS observed, EXISTS (
        FROM known later
        WHERE later.customer_id = this.customer_id AND later.product_area = this.product_area
          AND later.created > closed AND later.created <= closed + 7 * 86400) AS came_back
    FROM resolutions this)
SELECT product_area, date_trunc('month', created_at)::DATE AS month_start, count(*) AS resolved,
       count(*) FILTER (observed IS NOT TRUE) AS unobserved,
       count(*) FILTER (observed AND NOT reopened AND NOT came_back) AS held,
       held / nullif(resolved - unobserved, 0) AS held_share
FROM judged
GROUP BY product_area, month_start
