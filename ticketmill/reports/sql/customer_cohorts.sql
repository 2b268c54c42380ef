WITH placed AS (
    SELECT customer_id, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since
    FROM {{processed}} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, count(*) AS tickets, cohort_size,
       active_customers / cohort_size AS active_share
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
