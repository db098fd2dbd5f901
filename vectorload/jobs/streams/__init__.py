"""Streaming jobs. Each processes all available data, stops, and returns the resulting state."""
