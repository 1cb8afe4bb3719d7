"""Readers and writers for external data: staged tables, feed files, archives, the catalog and databases."""
