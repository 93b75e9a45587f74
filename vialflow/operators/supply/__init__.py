"""Vaccine supply analysis: batch locations, transports, inventory and demand."""
