"""Batch jobs that write their results to storage.

Each module has an entry point that takes input and output paths, and a ``(spark, data_dir)``
wrapper that runs the job in a new shared scratch directory and returns its output.
"""
