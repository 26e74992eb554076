"""Incremental loads that merge batches into stored tables without a full rebuild."""
