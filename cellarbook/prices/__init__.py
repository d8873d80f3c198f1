"""Market prices: quote ingestion, correction, validation and analysis."""
