"""Metrics defined once and computed at any grain."""
