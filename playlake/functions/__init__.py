"""Column expressions shared by the jobs, composed from Spark's built-in functions."""
