"""Structured Streaming jobs over the outbox listing and the run log."""
