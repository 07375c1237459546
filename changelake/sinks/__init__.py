"""Writers that are safe to retry and to interrupt. Existing files are never overwritten."""
