"""Spark MLlib ticket models, volume forecasting and message topic modelling."""
