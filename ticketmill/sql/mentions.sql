SELECT DISTINCT *
FROM (SELECT ticket_id, unnest(regexp_extract_all(initial_message, '#(T[0-9]+)', 1)) AS mentioned FROM tickets)
WHERE ticket_id <> mentioned AND mentioned IN (SELECT ticket_id FROM tickets)
