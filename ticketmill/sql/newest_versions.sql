SELECT * FROM ticket_updates
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, update_id DESC) = 1
