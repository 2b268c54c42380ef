WITH spans AS (
    SELECT *, epoch(created_at)::BIGINT AS opened,
           CASE WHEN resolution_time_hours > 0 AND resolution_time_hours < 10000 * 366 * 24
                THEN opened + round(resolution_time_hours * 3600)::BIGINT END AS closed
    FROM {{processed}}),
day_by_day AS (
    SELECT *, list_sum(list_transform(
        range(epoch(created_at::DATE)::BIGINT, closed + 1, 86400),
        lambda midnight: if(isodow(make_timestamp(midnight * 1000000)) > 5, 0,
            greatest(least(closed, midnight + 17 * 3600) - greatest(opened, midnight + 9 * 3600), 0)))) / 3600 AS worked
    FROM spans)
SELECT sla_plan, count(worked) AS finished, avg(resolution_time_hours) FILTER (worked IS NOT NULL) AS mean_hours,
       avg(worked) AS mean_office_hours, sum(sla_breached)::BIGINT AS breached,
       count(*) FILTER (worked > {{plan_limit}}) AS office_breached,
       count(*) FILTER (worked IS NULL AND sla_breached = 1) AS untimed
FROM day_by_day
GROUP BY sla_plan
