"""Readers and cleaners for the landed inputs: bar feed, history pages, CSV lines, trades, prediction log."""
