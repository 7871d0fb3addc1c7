"""DataFrame transformations: cleaning, lookups, data quality checks and dimensional modelling."""
