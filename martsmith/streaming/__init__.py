"""Structured Streaming jobs that keep staging and aggregates current as files land."""
