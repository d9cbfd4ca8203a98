"""Clickstream analytics on PySpark, in batch and with Structured Streaming."""

__version__ = "0.1.0"
