"""CSV parsing and schema inference over a table of ``file_name``, ``line_no`` and ``line``.

Line 1 of each file is its header. Lines are parsed independently, so a file of any size can be
processed in parallel across the cluster.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    count,
    count_if,
    get,
    posexplode_outer,
    when,
    zeroifnull,
)

from tillcast.functions import csv_text
from tillcast.functions.csv_text import TextType

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

_CANDIDATE_TYPES = (csv_text.INTEGER, csv_text.FLOAT, csv_text.DATE)


def _split_lines(lines: DataFrame, headers: bool) -> DataFrame:
    is_header = col("line_no") == 1
    filtered = lines.filter(
        (is_header if headers else ~is_header) & (col("line") != "")
    )
    return filtered.withColumn("fields", csv_text.split_fields(col("line")))


def parse_lines(lines: DataFrame, schema: Mapping[str, TextType]) -> DataFrame:
    """Parse each non-empty data line into a ``status`` and typed columns (null unless ``ok``).

    The status is ``bad_shape`` for malformed quoting or a wrong field count, and ``bad_value`` if
    a non-missing field cannot be parsed as its type.
    """
    text_cols = {
        f"_text_{name}": csv_text.missing_to_null(
            csv_text.unquote(get("fields", position))
        )
        for position, name in enumerate(schema)
    }
    typed_cols = {
        name: dtype.parse(col(f"_text_{name}")) for name, dtype in schema.items()
    }
    parse_failures = [
        col(f"_text_{name}").isNotNull() & col(name).isNull() for name in schema
    ]
    status = (
        when(~array_size("fields").eqNullSafe(len(schema)), BAD_SHAPE)
        .when(reduce(or_, parse_failures), BAD_VALUE)
        .otherwise(OK)
    )
    parsed = (
        _split_lines(lines, headers=False)
        .withColumns(text_cols)
        .withColumns(typed_cols)
    )
    return parsed.withColumn("status", status).select(
        "file_name",
        "line_no",
        "line",
        "status",
        *[when(col("status") == OK, col(name)).alias(name) for name in schema],
    )


def _fields(lines: DataFrame, headers: bool) -> DataFrame:
    exploded_fields = posexplode_outer("fields").alias("position", "field")
    return (
        _split_lines(lines, headers)
        .withColumn("width", array_size("fields"))
        .select("file_name", "width", exploded_fields)
        .filter(col("position").isNotNull())
        .withColumn("text", csv_text.unquote(col("field")))
    )


def infer_line_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column from all lines with the header's field count.

    Fields are aggregated by their line's field count before the join to the header, so only the
    aggregates are shuffled and joined, never the raw lines.
    """
    join_keys = ["file_name", "width", "position"]
    value = csv_text.missing_to_null(col("text"))
    values = _fields(lines, headers=False).withColumn("text", value)
    column_stats = values.groupBy(*join_keys).agg(
        count_if(col("text").isNull()).alias("missing"),
        count("text").alias("values"),
        bit_or(csv_text.type_bit(col("text"), _CANDIDATE_TYPES)).alias("bits"),
    )
    return (
        _fields(lines, headers=True)
        .join(column_stats, join_keys, "left")
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            col("text").alias("column_name"),
            csv_text.common_type(zeroifnull("bits"), _CANDIDATE_TYPES).alias(
                "inferred_type"
            ),
            zeroifnull("missing").alias("missing_count"),
            zeroifnull("values").alias("value_count"),
        )
    )
