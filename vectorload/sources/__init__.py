"""Readers: CSV and JSON files, archived topics, and the object table."""
