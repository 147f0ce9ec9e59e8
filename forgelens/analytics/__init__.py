"""Reports on the current state of each item, deduplicated to its latest record."""
