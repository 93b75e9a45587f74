"""Data quality: cleaning raw records and detecting validation rule violations."""
