"""Reshaping operators: unions, pivots, unpivots and grand total rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct, when

from tillcast.functions.columns import all_not_null


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, fill missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def stack_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator expression that unpivots one row into several, with multiple value columns.

    ``rows`` maps each label to the columns of its output row.
    """
    structs = [
        struct(
            lit(name).alias(label_col),
            *[value.alias(field) for field, value in row.items()]
        )
        for name, row in rows.items()
    ]
    return inline(array(*structs))


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Copy rows into a grand total group where ``group_col`` is null. Rows already null appear once."""
    overall_key = lit(None).cast(df.schema[group_col].dataType)
    group_keys = when(all_not_null(group_col), array(group_col, overall_key)).otherwise(
        array(overall_key)
    )
    return df.withColumn(group_col, explode(group_keys))


def pivot_dimension(
    df: DataFrame,
    index: str,
    dim: str,
    value: str,
    pivot_values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot ``dim`` into columns, summing ``value`` per ``index``. Missing combinations are null.

    Without ``pivot_values``, Spark finds them in an extra pass, up to ``spark.sql.pivotMaxValues``.
    """
    return (
        df.groupBy(index)
        .pivot(dim, list(pivot_values) if pivot_values else None)
        .agg(F.sum(value))
    )
