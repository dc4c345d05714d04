"""Models trained on a change feed to support pipeline operations."""
