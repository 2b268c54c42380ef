SELECT * EXCLUDE (records), unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
FROM {{split_uploads}}
