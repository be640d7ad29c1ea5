"""Streaming jobs: routing and hourly monitors over arriving files."""

__all__ = [
]
