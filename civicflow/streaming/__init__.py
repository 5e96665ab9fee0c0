"""Structured Streaming jobs over landed records and raw pages."""
