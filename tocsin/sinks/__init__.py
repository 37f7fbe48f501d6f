"""Restart-safe writers for tables, CSV exports and reports."""
