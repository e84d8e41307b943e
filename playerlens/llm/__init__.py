"""Corpus preparation for language-model training: quality, privacy, deduplication, tokens, packing."""
