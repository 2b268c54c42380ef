WITH RECURSIVE parents AS (
    SELECT ticket_id, max(mentioned) AS parent_id FROM {{mentions}} WHERE mentioned < ticket_id GROUP BY ticket_id),
chains AS (
    SELECT *, parent_id AS root_id, 1 AS depth FROM parents WHERE parent_id NOT IN (SELECT ticket_id FROM parents)
    UNION ALL
    SELECT parents.*, root_id, depth + 1 FROM parents JOIN chains ON chains.ticket_id = parents.parent_id)
SELECT * FROM chains
