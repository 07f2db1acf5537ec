"""Structured Streaming jobs: request scoring with model refresh, and windowed request counts."""
