"""Continuous delivery and topic consumption with Structured Streaming."""
