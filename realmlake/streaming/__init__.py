"""Structured Streaming building blocks.

``inbox`` and ``replay`` produce exact results regardless of late or duplicate rows, and keep their state in tables.
``live`` trades that guarantee for low latency: it keeps state in Spark's state store, bounded by a watermark.
"""
