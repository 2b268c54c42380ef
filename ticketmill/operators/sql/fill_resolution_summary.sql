SELECT ticket_id, resolution_summary FROM {{processed}}
