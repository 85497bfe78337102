"""Column expressions shared by all jobs.

Arguments are column names or SQL expressions; results use only built-in Spark expressions.
"""
