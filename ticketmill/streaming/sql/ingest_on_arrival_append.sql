WITH arrived AS {{uploaded_tickets is_raw AND loadable}}
SELECT * EXCLUDE (object_key) FROM {{processed arrived}}
