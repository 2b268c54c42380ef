WITH versions AS (
    SELECT ticket_id, update_id, exported_at, arrived_at, count(*) AS deliveries,
           floor((epoch_us(arrived_at) - epoch_us(exported_at)) / 1000000)::BIGINT AS delay,
           min(arrived_at) OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, update_id DESC) AS first_of_newer
    FROM ticket_updates
    GROUP BY ticket_id, update_id, exported_at, arrived_at)
SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, sum(deliveries)::BIGINT AS deliveries, count(*) AS versions,
       count(*) FILTER (delay > 3600) AS late_versions,
       count(ticket_id) FILTER (first_of_newer < arrived_at) AS overtaken_versions, max(delay) AS max_delay_seconds
FROM versions
GROUP BY arrival_day
