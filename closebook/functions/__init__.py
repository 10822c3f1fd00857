"""Column expressions built from native Spark functions, independent of the session time zone."""
