SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, product_area,
       issue_type))::INTEGER AS rank_no,
       product_area, issue_type, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_of_region,
       count(*) FILTER (reopened = 1) / count(*) AS reopen_rate
FROM {{processed}}
WHERE product_area IS NOT NULL AND issue_type IS NOT NULL
GROUP BY region, product_area, issue_type
QUALIFY rank_no <= 5
