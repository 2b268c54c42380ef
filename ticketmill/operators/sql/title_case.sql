SELECT ticket_id, priority, status, channel, customer_segment, sla_plan, if(has_region, region, NULL) AS region,
       product_area, issue_type, platform, customer_sentiment
FROM {{standardized (SELECT *, region IS NOT NULL AS has_region FROM tickets)}}
