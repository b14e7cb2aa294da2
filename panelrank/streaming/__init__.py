"""Daily jobs on Structured Streaming."""
