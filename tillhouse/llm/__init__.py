"""Prepare text for LLM training: filter, deduplicate, mix, format and pack.

Each operator is a function that takes and returns DataFrames. ``queries`` applies them to the
tables in a data directory. Nothing else in Tillhouse depends on this package.
"""
