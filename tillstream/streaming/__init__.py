"""Structured Streaming jobs. Each resumes from its checkpoint when run again in the same workspace."""
