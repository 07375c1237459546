"""Spark change data capture (CDC) pipeline from a shop database to bronze and silver lake tables."""
