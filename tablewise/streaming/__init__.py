"""Structured Streaming jobs over the purchase, fact and entry feeds."""
