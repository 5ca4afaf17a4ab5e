"""Batch processing of the operational sales table's change feed (inserts, updates and deletes)."""
