"""Structured Streaming runners for the jobs."""
