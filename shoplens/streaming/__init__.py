"""Structured Streaming jobs over visits, orders and the click feed, with a restart-safe sink."""
