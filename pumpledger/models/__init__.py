"""DataFrame transformations that build derived tables from the raw data."""
