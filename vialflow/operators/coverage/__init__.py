"""Vaccination coverage analyses: dose courses, coverage by age and uptake over time."""
