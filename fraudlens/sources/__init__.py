"""Table readers with declared schemas, and append-only table writers."""
