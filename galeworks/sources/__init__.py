"""Readers and writers for landed tables, versioned tables, snapshots and delivery batches."""
