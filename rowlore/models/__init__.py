"""Pluggable embedding models and language models."""
