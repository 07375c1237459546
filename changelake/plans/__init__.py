"""Batch jobs.

Each module defines functions that operate on DataFrames and lake paths, followed by predefined queries
that take ``(spark, data_dir)`` and run those functions on a :class:`~changelake.sources.dataset.Dataset`.
"""
