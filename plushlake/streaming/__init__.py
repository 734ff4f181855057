"""Structured Streaming versions of the marts and pageview monitors."""
