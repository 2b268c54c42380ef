SELECT ticket_id, customer_sentiment, sentiment_score FROM {{processed}}
