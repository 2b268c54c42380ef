SELECT ticket_id, csat_score, csat_bucket FROM {{processed}}
