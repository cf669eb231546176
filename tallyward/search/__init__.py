"""Batch keyword and vector search for a table of requests, with access control."""
