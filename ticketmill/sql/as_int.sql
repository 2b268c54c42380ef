CASE WHEN regexp_full_match($source, '[+-]?\d+') THEN try_cast($source AS INTEGER) END
