"""DataFrame-to-DataFrame transformations.

Operators never read from a path and never deduplicate their input: handling duplicate rows is up
to the caller. Time series operators take ``keys``, the columns that identify a series, and expect
one row per series and date, so the number of dates bounds the size of each window partition.
"""
