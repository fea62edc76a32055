"""Column expressions shared by the plans: all built-in Spark functions, no UDFs."""
