"""Structured Streaming jobs that read Parquet exports from landing folders.

Exports contain duplicates and can arrive over a year late, but totals must still reconcile. The
aggregation streams therefore use no watermark: they keep state for every row seen, on disk in
RocksDB, and their results don't depend on file boundaries or arrival order. The alert stream uses
timeouts instead, and evicts state once they expire.

Each module has a function that starts its stream, and a function taking ``(spark, data_dir)`` that
replays a stored table through that stream and returns the final table.
"""
