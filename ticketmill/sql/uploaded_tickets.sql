SELECT * EXCLUDE (header, fields) FROM {{uploaded_records $source}}
