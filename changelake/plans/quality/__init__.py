"""Data quality checks on the silver tables, and validation of source constraints in the lake."""
