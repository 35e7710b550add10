"""Storage backends: the Parquet warehouse, scratch tables and relational databases."""
