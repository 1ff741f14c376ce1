"""Structured Streaming jobs that keep tables up to date, and the runner shared by all of the library's streams."""
