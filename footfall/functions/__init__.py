"""Column expressions. All are built from native Spark functions and ignore the session time zone."""
