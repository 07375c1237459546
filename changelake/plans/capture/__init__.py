"""Generate CDC messages from source database extracts."""
