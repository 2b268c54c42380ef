"""DataFrame transformations: the ticket transform, and skew-tolerant joins and windows."""
