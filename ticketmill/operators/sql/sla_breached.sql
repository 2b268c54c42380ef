SELECT ticket_id, sla_plan, resolution_time_hours, sla_breached FROM {{processed}}
