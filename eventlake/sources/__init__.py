"""Input sources: archive folders and hosts, flat CSV files and Parquet tables."""
