WITH newest AS {{newest_versions}}
SELECT status, priority, count(*) AS tickets, count(*) FILTER (reopened = 1) AS reopened
FROM {{standardized newest}}
GROUP BY status, priority
