SELECT customer_id, count(*) AS tickets, (sum(count(*)) OVER ())::BIGINT AS total_tickets
FROM tickets
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY count(*) * 200 >= total_tickets
