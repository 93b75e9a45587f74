"""Rerunnable jobs that read a source, apply operators and write the results."""
