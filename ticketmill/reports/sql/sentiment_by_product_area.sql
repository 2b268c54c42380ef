SELECT product_area, count(*) AS tickets, avg(sentiment_score) AS mean_score,
       avg({{sentiment_level}}) AS mean_corrected_score
FROM {{processed}}
GROUP BY product_area
