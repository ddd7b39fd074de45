"""Data quality tests, freshness checks, and audits of the load and cleaning steps."""
