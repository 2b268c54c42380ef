CASE replace(lower(customer_sentiment), ' ', '_')
     WHEN 'very_negative' THEN -2 WHEN 'negative' THEN -1 WHEN 'positive' THEN 1 WHEN 'very_positive' THEN 2 ELSE 0 END
