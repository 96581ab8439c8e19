"""Column expressions for exact arithmetic, calendar labels and segments, using only Spark built-ins."""
