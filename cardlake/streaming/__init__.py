"""Structured Streaming versions of the jobs, for sources that arrive as files in a landing folder."""
