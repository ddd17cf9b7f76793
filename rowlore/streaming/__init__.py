"""Structured Streaming consumers. Each can be safely stopped and restarted at any time."""
