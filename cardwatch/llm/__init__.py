"""LLM training data preparation: filtering, deduplication, privacy, mixing, formatting and packing."""
