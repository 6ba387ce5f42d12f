"""Structured Streaming jobs over staged files and the raw order feed."""
