"""Column expressions for cleaning source values, using only built-in Spark functions."""
