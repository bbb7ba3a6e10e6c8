"""Structured Streaming jobs over contract rows as they arrive."""
