"""Output storage: Parquet tables in several layouts, flat CSV files and monthly indexes."""
