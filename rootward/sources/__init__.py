"""Data sources and storage: Parquet tables, CSV files and the warehouse."""
