CASE WHEN regexp_full_match($source, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND $source NOT LIKE '0000%'
     THEN try_strptime($source, '%Y-%m-%dT%H:%M:%S') END
