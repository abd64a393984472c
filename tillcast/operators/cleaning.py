"""Row-level data cleaning, derived columns and filters."""

from collections.abc import Mapping, Sequence
from datetime import date as Date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofyear,
    format_string,
    lit,
    log1p,
    month,
    raise_error,
    when,
    year,
)

from tillcast.functions.amounts import net_amount
from tillcast.functions.columns import all_null, named
from tillcast.functions.dates import DATE_FORMATS, parse_date
from tillcast.functions.numbers import MONEY_TOTAL
from tillcast.operators.profiling import null_counts

MAX_NULL_PCT = 99


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return df.distinct()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null."""
    return df.filter(~all_null(df.columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with the given per-column default values."""
    return df.withColumns(
        {c: coalesce(named(c), lit(value)) for c, value in defaults.items()}
    )


def flag_sparse_columns(
    counts: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> DataFrame:
    """Add a ``dropped`` flag to ``null_counts`` output for columns over ``max_null_pct`` null."""
    too_sparse = F.col("null_count") * 100 > F.col("row_count") * max_null_pct
    return counts.withColumn("dropped", too_sparse)


def drop_sparse_columns(
    df: DataFrame, cols: Sequence[str] = (), max_null_pct: float | None = None
) -> DataFrame:
    """Drop ``cols`` if present, plus any column over ``max_null_pct`` null (requires one scan)."""
    if max_null_pct is None:
        return df.drop(*cols)
    sparse = flag_sparse_columns(null_counts(df), max_null_pct).filter("dropped")
    return df.drop(*cols, *[row.column_name for row in sparse.collect()])


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in the order given."""
    return df.select(*[named(old).alias(new) for old, new in mapping.items()])


def parse_dates(
    df: DataFrame,
    cols: Sequence[str],
    formats: Sequence[str] = DATE_FORMATS,
    strict: bool = True,
    flag_prefix: str | None = None,
) -> DataFrame:
    """Parse string columns as dates; date and timestamp columns are cast instead.

    An unparseable value fails the job with an error that quotes it, or becomes null if not
    ``strict``. With ``flag_prefix``, a flag per column marks the rows that failed to parse.
    """
    dtypes, updates = dict(df.dtypes), {}
    for name in cols:
        raw = named(name)
        parsed = (
            parse_date(raw, formats) if dtypes[name] == "string" else raw.cast("date")
        )
        if flag_prefix:
            updates[flag_prefix + name] = raw.isNotNull() & parsed.isNull()
        if strict:
            error_message = format_string(
                "%s holds '%s', which is not a date", lit(name), raw
            )
            parsed = coalesce(parsed, when(raw.isNotNull(), raise_error(error_message)))
        updates[name] = parsed
    return df.withColumns(updates)


def log_transform(df: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_log`` = ln(1 + value) to reduce right skew; null for values <= -1."""
    return df.withColumn(f"{col}_log", log1p(col))


def net_sales(items: DataFrame) -> DataFrame:
    """Add ``sales_amount``, the value of each order line after its discount."""
    return items.withColumn("sales_amount", net_amount().cast(MONEY_TOTAL))


def calendar_parts(
    df: DataFrame, date: str, base_year: int | Column | None = None
) -> DataFrame:
    """Add the year, month, day and day of year, and the signed year offset from ``base_year``."""
    parts = {
        "sale_year": year(date),
        "month_no": month(date),
        "day_no": dayofmonth(date),
        "day_of_year": dayofyear(date),
    }
    if base_year is not None:
        parts["years_ahead"] = year(date) - base_year
    return df.withColumns(parts)


def filter_range(df: DataFrame, col: str, lo: Any, hi: Any) -> DataFrame:
    """Keep rows where ``col`` is between ``lo`` and ``hi``, inclusive."""
    return df.filter(F.col(col).between(lo, hi))


def filter_years(df: DataFrame, date: str, years: Sequence[int]) -> DataFrame:
    """Keep rows dated in ``years``. The extra range predicate lets the scan skip row groups."""
    if not years:
        return df.filter(lit(False))
    in_range = filter_range(df, date, Date(min(years), 1, 1), Date(max(years), 12, 31))
    return in_range.filter(year(date).isin(*years))


def filter_intervals_within(
    df: DataFrame, start: str, end: str, lo: Date, hi: Date
) -> DataFrame:
    """Keep intervals that start on or after ``lo`` and end on or before ``hi``."""
    return df.filter((F.col(start) >= lo) & (F.col(end) <= hi))
