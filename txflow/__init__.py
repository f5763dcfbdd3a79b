"""Batch and streaming Spark jobs for card, retail, taxi and text data."""

__version__ = "0.1.0"
