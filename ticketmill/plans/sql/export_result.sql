SELECT * FROM {{plan_breaches}}
