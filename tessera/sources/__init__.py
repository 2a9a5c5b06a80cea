"""Table sources and sinks: Parquet tables, CSV files and folders, literal and synthetic tables."""
