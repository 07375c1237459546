"""Readers for topics, bronze files, source extracts and the schema registry."""
