"""Operators that prepare training text for language models: scoring, deduplication, filtering and packing."""
