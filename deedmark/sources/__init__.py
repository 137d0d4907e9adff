"""Table schemas, and readers and writers for shared storage."""
