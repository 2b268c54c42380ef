SELECT ticket_id, resolution_time_hours FROM {{processed}}
