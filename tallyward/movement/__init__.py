"""Resumable export, ingestion, pull and push jobs that deliver audit data to consumers."""
