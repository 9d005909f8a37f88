"""Corpus preparation for language-model training: deduplication, quality, leaks, tokens and shards."""
