"""Readers and writers for Parquet tables, workbooks, CSV files and relational databases."""
