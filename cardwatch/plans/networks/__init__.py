"""Graph-based fraud analysis of clients linked by shared identifiers and cards linked by shared terminals."""
