"""Column functions: per-row keys and tokens, and string building."""
