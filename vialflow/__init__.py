"""Spark jobs that load, validate and analyse the records of an immunisation programme."""

__version__ = "0.1.0"
