"""Workforce operators for staff rosters, exposure and contact tracing."""
