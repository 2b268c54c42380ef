SELECT product_area, count(*) FILTER (object_key IS NULL) AS processed_tickets,
       count(*) FILTER (object_key IS NULL AND sla_breached = 1) AS breached, count(object_key) AS raw_records
FROM (FROM {{processed}} UNION ALL BY NAME FROM {{raw_zone_processed}})
GROUP BY product_area
