SELECT created_day, count(created_at) AS tickets, count(*) FILTER (is_resolved = 1) AS resolved
FROM (SELECT unnest(generate_series(DATE '2024-10-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS created_day)
LEFT JOIN {{processed}} ON region = 'Eu' AND created_at::DATE = created_day
GROUP BY created_day
