SELECT resolution_speed, csat_bucket, count(*) AS tickets, count(*) - count({{rating}}) AS unrated,
       count(*) / sum(count(*)) OVER (PARTITION BY resolution_speed) AS share_of_speed
FROM {{processed}}
GROUP BY resolution_speed, csat_bucket
