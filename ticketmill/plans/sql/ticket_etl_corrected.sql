SELECT * REPLACE ({{sentiment_level}} AS sentiment_score, if({{rating}} IS NULL, NULL, csat_bucket) AS csat_bucket)
FROM {{processed}}
