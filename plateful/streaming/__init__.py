"""Structured Streaming jobs over review deliveries."""
