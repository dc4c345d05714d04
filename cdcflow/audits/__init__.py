"""Read-only data quality checks for landing files, feeds, snapshots and replicas."""
