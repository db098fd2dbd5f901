"""Batch load jobs. Each returns the resulting target contents or a summary report."""
