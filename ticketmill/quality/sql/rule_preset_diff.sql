SELECT feature, coded_value, corrected_value, count(*) AS tickets, coded_value IS DISTINCT
FROM corrected_value AS differs
FROM (
    SELECT 'sentiment_score' AS feature, sentiment_score::VARCHAR AS coded_value,
           {{sentiment_level}}::VARCHAR AS corrected_value
    FROM {{processed}}
    UNION ALL
    SELECT 'csat_bucket', csat_bucket, if({{rating}} IS NULL, NULL, csat_bucket) FROM {{processed}})
GROUP BY feature, coded_value, corrected_value
