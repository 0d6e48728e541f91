"""The hourly Gold table: features, audits, snapshots and maintenance."""
