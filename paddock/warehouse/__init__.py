"""The warehouse: five partitioned Parquet tables and the writes that keep them
consistent (insert-if-absent, replace by key, flag last)."""

__all__ = []
