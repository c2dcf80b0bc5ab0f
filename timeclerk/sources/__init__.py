"""Table schemas, readers and snapshot writers."""
