SELECT ticket_id, resolution_time_hours, resolution_speed FROM {{processed}}
