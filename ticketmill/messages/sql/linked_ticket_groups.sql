WITH RECURSIVE links AS (FROM {{mentions}} UNION SELECT mentioned, ticket_id FROM {{mentions}}),
labels(ticket_id, group_id) USING KEY (ticket_id) AS (
    SELECT DISTINCT ticket_id, ticket_id FROM links
    UNION ALL
    SELECT links.mentioned, min(labels.group_id)
    FROM labels JOIN links USING (ticket_id) JOIN recurring.labels AS known ON known.ticket_id = links.mentioned
    WHERE labels.group_id < known.group_id
    GROUP BY links.mentioned)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
