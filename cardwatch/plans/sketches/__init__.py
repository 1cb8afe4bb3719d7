"""Sketch-based approximations for queries whose exact results would require a full shuffle."""
