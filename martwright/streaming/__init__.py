"""Structured Streaming jobs that update tables incrementally.

Per-key state is kept in Spark's state store, and each micro-batch writes only the keys that it changed.
These jobs accept arbitrarily late data, so state is never evicted; use the RocksDB state store on a cluster.
"""
