"""Structured Streaming jobs that run the checks and registry updates on continuously arriving data."""
