"""Publish, triage, repair and replay rejected messages."""
