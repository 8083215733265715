"""Column-level functions: text identity, vectors, ids, payload JSON and times."""
