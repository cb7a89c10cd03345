"""Structured Streaming building blocks that incrementally update results as requests arrive."""
