"""Statistical models fitted with Spark MLlib on features derived from the tables in Spark."""
