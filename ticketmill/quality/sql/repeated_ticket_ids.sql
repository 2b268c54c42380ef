WITH repeats AS (
    SELECT ticket_id, count(*) AS row_count, list(DISTINCT cells) AS variants
    FROM (SELECT ticket_id, list_value(*COLUMNS(*)) AS cells
          FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (
              if(resolution_time_hours = 0, 0, resolution_time_hours) AS resolution_time_hours) FROM tickets)))
    WHERE ticket_id IS NOT NULL
    GROUP BY ticket_id HAVING count(*) > 1)
SELECT ticket_id, row_count, len(variants) AS distinct_rows,
       coalesce(array_to_string(list_filter(names, lambda name, place: len(list_filter(
           variants, lambda cells: cells[place] IS DISTINCT FROM variants[1][place])) > 0), ','),
           '') AS differing_columns
FROM (SELECT *, (SELECT list(column_name) FROM (DESCRIBE tickets)) AS names FROM repeats)
