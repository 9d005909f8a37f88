"""Structured Streaming: message decoding, dedup, windows and dead letters."""
