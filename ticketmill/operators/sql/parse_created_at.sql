SELECT ticket_id, created_at FROM {{processed}}
