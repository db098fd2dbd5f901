"""Pre-load audits of the sources, and post-load audits of the receipts and the target."""
