-- An aggregate over the column `value`, which is null for an empty field.
CASE WHEN count(value) = 0 THEN 'string'
     WHEN count({{as_int value}}) = count(value) THEN 'int'
     WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) = count(value) THEN 'bigint'
     WHEN count({{as_double value}}) = count(value) THEN 'double'
     WHEN count(try_cast(value[:10] AS DATE)) < count(value)
          THEN if(bool_and(lower(value) IN ('true', 'false')), 'boolean', 'string')
     WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')) THEN 'date'
     WHEN bool_and(regexp_full_match(
          value, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')) THEN 'timestamp'
     ELSE 'string' END
