SELECT column_name, unnest(profile)
FROM (
    UNPIVOT (
        SELECT struct_pack(
            row_count := count(*),
            null_values := count(*) - count(COLUMNS(*)),
            blank_values := count(CASE WHEN replace(COLUMNS(*)::VARCHAR, ' ', '') = '' THEN 1 END),
            distinct_values := count(DISTINCT COLUMNS(*)),
            max_length := max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR)::INTEGER END))
        FROM tickets)
    ON COLUMNS(*) INTO NAME column_name VALUE profile)
