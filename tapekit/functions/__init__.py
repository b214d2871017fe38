"""Column expressions and schema transforms shared by the jobs."""
