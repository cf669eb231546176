"""Data sources and sinks: input tables, the landing area and output tables."""
