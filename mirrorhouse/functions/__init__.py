"""Column functions. All are built-in Spark expressions and work in any session time zone."""
