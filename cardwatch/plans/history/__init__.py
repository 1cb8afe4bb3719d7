"""History tracking: SCD Type 2 dimensions for terminals and the passport blacklist, and versioned transactions."""
