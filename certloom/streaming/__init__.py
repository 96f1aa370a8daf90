"""Structured Streaming jobs.

The final output tables are independent of arrival order, micro-batch boundaries and restarts, and
late data is never dropped. State is therefore stored on disk in RocksDB.

Each job has a `keep_...` function that starts it on any streaming DataFrame, and an entry point
that runs it on a folder of input tables (see `arrivals`).
"""
