WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) + INTERVAL 24 HOURS
           AS starts
    FROM {{processed}} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)
SELECT customer_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS tickets,
       count(*) FILTER (reopened = 1) AS reopened
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY created_at) AS episode FROM gaps)
GROUP BY customer_id, episode
