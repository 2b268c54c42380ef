WITH rated AS (SELECT *, {{timed_hours}} AS hours FROM {{processed}} WHERE {{rating}} IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER by_hours + count(*) OVER by_hours AS hours_rank,
           rank() OVER by_score + count(*) OVER by_score AS score_rank
    FROM rated
    WINDOW by_hours AS (PARTITION BY customer_segment, hours IS NULL ORDER BY hours),
           by_score AS (PARTITION BY customer_segment, hours IS NULL ORDER BY csat_score)),
measured AS (
    SELECT customer_segment, count(*) AS rated, avg(sign(csat_score - 3)) AS net_score,
           corr(hours_rank, score_rank) FILTER (hours IS NOT NULL) AS hours_corr,
           corr(reopened, csat_score) FILTER (reopened IN (0, 1)) AS reopened_corr
    FROM ranked GROUP BY customer_segment)
SELECT customer_segment, rated, net_score,
       CASE WHEN abs(hours_corr) <= 1e-9 THEN 0 WHEN isfinite(hours_corr) THEN hours_corr END AS hours_corr,
       CASE WHEN abs(reopened_corr) <= 1e-9 THEN 0 WHEN isfinite(reopened_corr) THEN reopened_corr END AS reopened_corr
FROM measured
