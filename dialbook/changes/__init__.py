"""Change data capture (CDC) jobs that update stored tables from the holder change feed."""
