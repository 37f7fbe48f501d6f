"""Readers and parsers for the archive, CSV exports, feed responses and forecast requests."""
