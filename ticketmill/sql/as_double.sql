CASE WHEN regexp_full_match($source, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN try_cast($source AS DOUBLE) END
