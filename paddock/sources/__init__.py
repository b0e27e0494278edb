"""Scans of landed feeds with declared schemas."""

from paddock.sources.landing import Landing

__all__ = ["Landing"]
