"""Product catalog JSON ingestion, upserts, change history and data quality checks."""
