"""Table-level operations: row updates, join-based changes, schema evolution,
duplicates and merges, trees, property tables and link moves."""
