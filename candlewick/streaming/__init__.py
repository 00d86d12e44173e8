"""Structured Streaming jobs over the trade stream, the bar feed and the prediction log."""
