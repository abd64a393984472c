"""Sorting, top-k selection and previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    row_number,
)

from tillcast.functions.columns import all_not_null
from tillcast.operators.reshape import labelled_union


def _sort_columns(names: Sequence[str], descending: bool) -> list[Column]:
    return [
        desc_nulls_last(name) if descending else asc_nulls_last(name) for name in names
    ]


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort rows with nulls last in either direction."""
    return df.orderBy(*_sort_columns(by, descending))


def _first_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows per group. Each task applies the limit before the shuffle."""
    candidates = df if keys else df.orderBy(*order_by).limit(n)
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn("place", row_num).filter(col("place") <= n)


def top_k(
    df: DataFrame, by: str, k: int, tiebreak: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by non-null ``by``, then lowest ``tiebreak``, ranked in ``place``."""
    return _first_n_per_group(
        df.filter(all_not_null(by)), k, [desc(by), asc(tiebreak)], keys
    )


def preview(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    last: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first or last ``n`` rows per group, with ``place`` numbered from that end."""
    return _first_n_per_group(df, n, _sort_columns(order_by, last), keys)


def head_and_tail(
    df: DataFrame,
    order_by: Sequence[str],
    head: int = 3,
    tail: int = 5,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each group's head and tail, labelled by ``side``. They may overlap in small groups."""
    sides = {
        "head": preview(df, head, order_by, keys=keys),
        "tail": preview(df, tail, order_by, last=True, keys=keys),
    }
    return labelled_union(sides, "side")
