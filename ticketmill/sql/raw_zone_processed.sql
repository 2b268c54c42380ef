WITH raw_zone AS {{uploaded_tickets is_raw AND is_current AND loadable}}
SELECT * EXCLUDE (upload_id) FROM {{processed raw_zone}}
