"""Test data, pure-Python reference parsers and assertion helpers."""
