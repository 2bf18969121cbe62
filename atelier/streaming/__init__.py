"""Structured Streaming jobs over the wide feed and the order fact."""
