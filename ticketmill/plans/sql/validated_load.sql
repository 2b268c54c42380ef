WITH conflicts AS (SELECT ticket_id FROM (SELECT DISTINCT * FROM tickets) GROUP BY ticket_id HAVING count(*) > 1)
SELECT * FROM (
    SELECT ticket_id, created_at, resolution_time_hours, csat_score,
           concat_ws(',',
               CASE WHEN ticket_id IS NULL THEN 'no_id' END,
               CASE WHEN ticket_id IN (FROM conflicts) THEN 'id_conflict' END,
               CASE WHEN {{parsed_time created_at}} IS NULL THEN 'bad_time' END,
               CASE WHEN resolution_time_hours < 0 OR NOT isfinite(resolution_time_hours) THEN 'bad_hours' END,
               CASE WHEN csat_score NOT BETWEEN 1 AND 5 THEN 'bad_csat' END) AS reasons
    FROM tickets)
WHERE reasons <> ''
