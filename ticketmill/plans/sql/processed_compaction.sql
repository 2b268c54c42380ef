SELECT * EXCLUDE (exported_at, arrived_at) FROM {{processed ticket_updates}}
