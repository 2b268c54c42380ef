CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END
