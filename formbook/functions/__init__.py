"""Column expressions that use only native Spark functions and tolerate malformed values."""
