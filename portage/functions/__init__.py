"""Column-expression helpers: text forms, patterns and hashes."""
