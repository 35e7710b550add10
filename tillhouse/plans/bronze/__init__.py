"""Ingestion and maintenance jobs for the append-only bronze tables."""
