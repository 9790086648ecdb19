"""Structured Streaming jobs. Each resumes from its checkpoint and never drops late data."""
