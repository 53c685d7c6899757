"""Structured Streaming jobs. Each one resumes from its checkpoint folder."""
