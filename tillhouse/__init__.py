"""Tillhouse: a retail warehouse on Spark, from raw deliveries to bronze, silver and gold tables."""

__version__ = "0.1.0"
