"""Column expressions shared by the jobs; all built-in Spark SQL, no UDFs."""
