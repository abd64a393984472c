"""Named reports: functions of ``(spark, data_dir)`` that apply operators to the retail tables.

``sql/`` contains an equivalent DuckDB query for each report; the tests compare their results.
"""
