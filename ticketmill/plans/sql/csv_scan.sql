SELECT * EXCLUDE (object_key) FROM {{uploaded_tickets true}}
