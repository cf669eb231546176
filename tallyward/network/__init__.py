"""Firewall allowlists and login IP address analysis."""
