"""Per-account document generation, indexing, and exact and approximate vector search."""
