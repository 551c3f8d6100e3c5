"""Table schemas, readers, writers and the table warehouse."""
