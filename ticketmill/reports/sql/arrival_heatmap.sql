SELECT channel, weekday_no, hour_of_day, sum(n)::BIGINT AS tickets,
       sum(n) / sum(sum(n)) OVER (PARTITION BY channel) AS share_of_channel, max(n) AS peak_tickets
FROM (SELECT channel, created_at::DATE, isodow(created_at)::INTEGER AS weekday_no,
    hour(created_at)::INTEGER AS hour_of_day, count(*) AS n
      FROM {{processed}} WHERE created_at IS NOT NULL GROUP BY ALL)
GROUP BY channel, weekday_no, hour_of_day
