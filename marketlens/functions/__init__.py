"""Column expressions shared by the builders and reports.

Every function here returns a ``pyspark.sql.Column`` made of built-in Spark expressions, so
that it stays inside whole-stage code generation and needs no Python worker.
"""
