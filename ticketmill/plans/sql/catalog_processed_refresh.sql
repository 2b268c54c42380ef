WITH run_1 AS {{processed tickets}}, run_2 AS {{processed ticket_updates}},
described AS (
    SELECT 1 AS run_no, column_name, row_number() OVER () AS column_no, column_type FROM (DESCRIBE FROM run_1)
    UNION ALL
    SELECT 2, column_name, row_number() OVER (), column_type FROM (DESCRIBE FROM run_2)),
counted AS (
    SELECT 1 AS run_no, * FROM (UNPIVOT (SELECT count(COLUMNS(*))
    FROM run_1) ON COLUMNS(*) INTO NAME column_name VALUE filled_values)
    UNION ALL
    SELECT 2, * FROM (UNPIVOT (SELECT count(COLUMNS(*))
    FROM run_2) ON COLUMNS(*) INTO NAME column_name VALUE filled_values))
SELECT run_no, column_name, column_no::INTEGER AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
       filled_values
FROM described JOIN counted USING (run_no, column_name)
