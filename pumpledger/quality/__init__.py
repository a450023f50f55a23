"""Data quality checks and audits for feeds, raw rows, prices and stored histories."""
