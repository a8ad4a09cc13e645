"""Structured Streaming jobs over the order and dispatch feeds."""
