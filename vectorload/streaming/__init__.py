"""Loads and monitors that run as Structured Streaming queries."""
