"""Structured Streaming jobs that keep game tables, audits, scores and metrics current."""
