"""Readers for tables, directories and HTTP endpoints, and parsers for their payloads."""
