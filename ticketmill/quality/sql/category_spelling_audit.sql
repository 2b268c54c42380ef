WITH spellings AS (
    SELECT column_name, raw_value, {{title_cased raw_value}} AS clean_value, count(*) AS row_count
    FROM (UNPIVOT tickets
          ON priority, status, channel, customer_segment, sla_plan, region, product_area, issue_type, platform,
          customer_sentiment
          INTO NAME column_name VALUE raw_value)
    GROUP BY column_name, raw_value)
SELECT *, count(DISTINCT clean_value) OVER (PARTITION BY column_name,
       replace(lower(trim(raw_value, ' ')), '_', ' ')) AS clean_variants
FROM spellings
