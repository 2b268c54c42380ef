SELECT ticket_id, coalesce(region, 'Unknown') AS region FROM tickets
