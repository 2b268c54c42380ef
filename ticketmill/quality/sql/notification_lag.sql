WITH writes AS (
    SELECT min(epoch_us(written_at)) AS written, (min(epoch_us(received_at)) - written) / 1e6 AS delay
    FROM {{notification_records}}
    WHERE action = 'process' AND sequencer IS NOT NULL AND written_at IS NOT NULL
    GROUP BY decoded_key, sequencer)
SELECT make_timestamp(written)::DATE AS written_day, count(*) AS writes, count(*) FILTER (delay > 900) AS slow_writes,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM writes
GROUP BY ALL
