"""Tests for the corpus operators. All texts, people, addresses and credentials in them are synthetic."""
