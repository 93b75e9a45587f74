"""Vaccine safety analysis: reported symptoms and their association with administered doses."""
