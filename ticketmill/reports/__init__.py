"""Reports on service levels, volume, resolution times, satisfaction and customers.

Parameter names indicate the expected input: `processed` tickets come from `transform_tickets` or a published
table, and `standardized` tickets from `cleaning.standardize`, which preserves null hours for open tickets.
Rows are not deduplicated, and a null category forms its own group.
"""
