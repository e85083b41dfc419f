"""Structured Streaming jobs: continuous ingestion and running totals."""

__all__ = [
]
