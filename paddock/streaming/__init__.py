"""Structured Streaming versions of the loads.

Landed feed files are read as streams with declared schemas.  Append-only
outputs use the file sink (exactly once through its commit log); outputs that
replace rows use ``foreachBatch`` with writes that are idempotent per batch
(replace by key, insert-if-absent, whole-result overwrite), so a batch
replayed after a restart changes nothing.
"""
