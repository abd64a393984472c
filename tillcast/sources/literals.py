"""Small DataFrames built from in-memory values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    """Build a DataFrame from JSON-serializable values.

    Unlike ``createDataFrame``, this doesn't start a Python worker.
    """
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in types.items())
    records_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    parsed = from_json(
        lit(records_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))
