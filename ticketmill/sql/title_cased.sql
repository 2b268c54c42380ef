array_to_string(list_transform(string_split($source, ' '), lambda w: upper(w[:1]) || lower(w[2:])), ' ')
