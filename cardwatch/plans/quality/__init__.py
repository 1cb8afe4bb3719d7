"""Data quality checks for feeds, master data and history tables."""
