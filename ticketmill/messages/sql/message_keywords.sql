WITH counted AS (SELECT * FROM {{standardized}} WHERE issue_type IS NOT NULL AND initial_message IS NOT NULL),
scored AS (
    SELECT issue_type, word, count(*) AS messages,
           count(*) * ln((SELECT count(*) FROM counted) / sum(count(*)) OVER (PARTITION BY word)) AS score
    FROM (SELECT issue_type, unnest(list_distinct(regexp_extract_all(lower(initial_message), '\pL+'))) AS word
          FROM counted)
    GROUP BY issue_type, word)
SELECT issue_type, (row_number() OVER (PARTITION BY issue_type ORDER BY score DESC, word))::INTEGER AS rank_no, word,
       messages, score
FROM scored
QUALIFY rank_no <= 10
