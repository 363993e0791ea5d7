"""Structured Streaming jobs over the response log and the source change feed."""
