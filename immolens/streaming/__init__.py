"""Structured Streaming versions of the log jobs, for logs that arrive as files."""
