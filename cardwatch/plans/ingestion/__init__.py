"""Data ingestion: archives, feed files, the inbox, master data and staging tables."""
