"""Structured Streaming: the recurring incremental load."""
