"""Structured Streaming stages and their chain."""
