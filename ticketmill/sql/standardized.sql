SELECT * REPLACE (
    {{parsed_time created_at}} AS created_at,
    {{title_cased priority}} AS priority,
    {{title_cased status}} AS status,
    {{title_cased channel}} AS channel,
    {{title_cased customer_segment}} AS customer_segment,
    {{title_cased sla_plan}} AS sla_plan,
    {{title_cased coalesce(region, 'Unknown')}} AS region,
    {{title_cased product_area}} AS product_area,
    {{title_cased issue_type}} AS issue_type,
    {{title_cased platform}} AS platform,
    {{title_cased customer_sentiment}} AS customer_sentiment)
FROM $source
