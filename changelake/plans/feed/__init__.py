"""Content and delivery audits for the change topics."""
