"""Bronze layer ingestion, maintenance and monitoring."""
