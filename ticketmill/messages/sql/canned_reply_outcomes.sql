SELECT trim(regexp_replace(regexp_replace(lower(agent_first_reply), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'),
       ' ') AS reply_form,
       count(*) AS uses, count({{rating}}) AS rated, avg({{rating}}) AS mean_csat,
       count(*) FILTER (reopened = 1) / count(*) AS reopen_rate
FROM tickets
WHERE reply_form <> ''
GROUP BY reply_form
HAVING count(*) >= 2
