"""Column expressions for data cleaning and metrics, using only built-in Spark functions."""
