"""Data quality reports on errors and anomalies in deliveries and bronze tables."""
