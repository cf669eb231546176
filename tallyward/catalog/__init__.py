"""Catalog metadata derived from the logs: lineage, popularity and metric definitions."""
