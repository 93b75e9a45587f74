"""Checks and analyses grouped by domain, plus the joins and shared definitions they build on.

Every query takes a SparkSession and a source (a folder of tables or a mapping of table names to
DataFrames) and returns a DataFrame. String comparisons are exact, and nulls never match.
"""
