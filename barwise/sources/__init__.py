"""Readers of raw exchange and bot data, with explicit schemas, and table sinks."""
