"""Structured Streaming jobs for daily feeds."""
