"""Business tables and reports for dashboards."""
