"""Alert case management: summaries and evidence for investigators, and metrics for rule tuning."""
