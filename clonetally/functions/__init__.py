"""Column expressions and Arrow helpers for operations that have no Spark built-in."""
