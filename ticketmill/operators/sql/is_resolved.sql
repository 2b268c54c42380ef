SELECT ticket_id, status, is_resolved FROM {{processed}}
