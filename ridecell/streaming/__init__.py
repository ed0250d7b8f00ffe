"""Structured Streaming jobs over an inbox folder of landed batch files."""
