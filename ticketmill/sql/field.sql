nullif(fields[list_position(header, '$source')], '')
