"""Data profiling: null counts, cardinality, column type inference, duplicates and key uniqueness."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    bool_and,
    broadcast,
    coalesce,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.concurrency import map_concurrently
from tillcast.functions.columns import all_null, any_null, all_not_null, named
from tillcast.functions.dates import DATE_FORMATS, parse_date
from tillcast.functions.numbers import percent, safe_divide, total
from tillcast.operators.ordering import sort_rows
from tillcast.operators.ranking import add_row_number
from tillcast.operators.reshape import labelled_union, stack_rows, union_all
from tillcast.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

# Thresholds for categorical columns, the date detection sample size, and the max sample value length.
MAX_NUMERIC_CATEGORIES = 10
MAX_TEXT_CATEGORIES = 1000
MAX_CATEGORY_LENGTH = 50
TIME_SAMPLE = 10
SAMPLE_LENGTH = 40

# Rows to read per requested value when sampling several columns in one pass.
_ROWS_PER_VALUE = 100

# 2**14 registers give a standard error of 0.8% in 16 KB per sketch.
SKETCH_BITS = 14


def report_per_table(
    tables: Tables, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report`` to each table and union the results with a leading ``table_name`` column."""
    return labelled_union(
        {name: report(df) for name, df in tables.items()}, "table_name"
    )


def _type_family(data_type: DataType) -> str:
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "time"
    if isinstance(data_type, NumericType | BooleanType):
        return "number"
    return "text" if isinstance(data_type, StringType) else "other"


def _aggregate_per_column(
    df: DataFrame, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row of aggregates per column, in a single pass that shuffles one row per task."""
    aggs_by_column = {
        name: {field: aggregate(named(name)) for field, aggregate in aggregates.items()}
        for name in df.columns
    }
    return df.agg(
        count("*").alias("row_count"), stack_rows("column_name", aggs_by_column)
    )


def _null_count(column: Column) -> Column:
    return count("*") - count(column)


def null_counts(df: DataFrame) -> DataFrame:
    """Return the row count and null count for every column, including those without nulls."""
    return _aggregate_per_column(df, null_count=_null_count).select(
        "column_name", "row_count", "null_count"
    )


def columns_with_nulls(counts: DataFrame) -> DataFrame:
    """Filter per-table null counts to columns that contain nulls and add the null percentage."""
    return counts.filter(F.col("null_count") > 0).select(
        "table_name",
        "column_name",
        "null_count",
        "row_count",
        percent("null_count", "row_count").alias("null_pct"),
    )


def missing_report(tables: Tables) -> DataFrame:
    """Report the columns that contain nulls across all tables."""
    return columns_with_nulls(report_per_table(tables, null_counts))


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts without shuffling raw values."""
    return _aggregate_per_column(
        df,
        null_count=_null_count,
        distinct_estimate=lambda column: hll_sketch_estimate(distinct_sketch(column)),
    ).select("column_name", "row_count", "null_count", "distinct_estimate")


def _column_metadata(tables: Tables) -> pa.Table:
    fields = [(table, field) for table, df in tables.items() for field in df.schema]
    return pa.Table.from_pylist(
        [
            {
                "column_id": column_id,
                "table_name": table,
                "column_name": field.name,
                "storage_type": field.dataType.simpleString(),
                "family": _type_family(field.dataType),
            }
            for column_id, (table, field) in enumerate(fields)
        ]
    )


def _unpivot_tables(tables: Tables) -> Iterator[DataFrame]:
    id_offset = 0
    for df in tables.values():
        string_values = array(*[named(name).cast("string") for name in df.columns])
        exploded = df.select(posexplode(string_values).alias("position", "text"))
        yield exploded.select(
            (F.col("position") + id_offset).alias("column_id"), "text"
        )
        id_offset += len(df.columns)


def column_profile(tables: Tables, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Compute exact statistics for every column of every table, one row per column.

    All cells are unpivoted to (column, text) pairs and aggregated together. This distributes each
    column's distinct values across the cluster and scales linearly with the cell count, whereas a
    distinct count per column is quadratic in the table's width. ``sample_value`` is the mode.
    """
    metadata = _column_metadata(tables)
    text_ids = [c["column_id"] for c in metadata.to_pylist() if c["family"] == "text"]
    parsed_date = when(
        F.col("column_id").isin(text_ids), parse_date(F.col("text"), formats)
    )
    frequencies = (
        union_all(_unpivot_tables(tables)).groupBy("column_id", "text").count()
    )
    stats = frequencies.groupBy("column_id").agg(
        F.sum("count").alias("rows"),
        F.sum(when(all_not_null("text"), F.col("count"))).alias("values"),
        count("text").alias("distinct"),
        count(parsed_date).alias("dates"),
        F.sum(length("text") * F.col("count")).alias("characters"),
        F.max(when(all_not_null("text"), struct("count", "text")))["text"].alias(
            "mode"
        ),
    )
    metadata_df = stats.sparkSession.createDataFrame(metadata)
    # ``stats`` has only one row per column, so it is small enough to broadcast.
    return metadata_df.join(broadcast(stats), "column_id", "left").select(
        *metadata_df.columns,
        zeroifnull("rows").alias("row_count"),
        (zeroifnull("rows") - zeroifnull("values")).alias("null_count"),
        zeroifnull("distinct").alias("distinct_count"),
        zeroifnull("dates").alias("distinct_dates"),
        safe_divide("characters", "values").alias("mean_length"),
        coalesce(substring("mode", 1, SAMPLE_LENGTH), lit("None")).alias(
            "sample_value"
        ),
    )


def _detect_dates_in_head(
    df: DataFrame,
    cols: Sequence[str],
    sort_key: Column,
    sample: int,
    formats: Sequence[str],
) -> dict[str, bool]:
    """Check whether each column's first ``sample`` non-null values all parse as dates.

    Columns with fewer than ``sample`` values in the leading rows are omitted from the result.
    """
    row_limit = sample * _ROWS_PER_VALUE
    sort_order = sort_key.asc_nulls_last()
    head = (
        df.filter(~all_null(cols))
        .orderBy(sort_order, named(cols[0]).asc_nulls_last())
        .limit(row_limit)
    )
    with_running_count = head.withColumn(
        "_rows_so_far", count("*").over(Window.orderBy(sort_order))
    )

    def check_sample_dates(name: str) -> Column:
        # The limit may split rows tied on the last sort key, and only the first column breaks ties.
        is_reliable = (F.col("_rows_so_far") < row_limit) | lit(name == cols[0])
        is_date = parse_date(named(name), formats).isNotNull()
        value = struct(
            "_rows_so_far", named(name).alias("text"), is_date.alias("is_date")
        )
        values = sort_array(collect_list(when(is_reliable & all_not_null(name), value)))
        return when(
            size(values) >= sample, array_min(F.slice(values["is_date"], 1, sample))
        )

    results = zip(
        cols,
        with_running_count.agg(*map(check_sample_dates, cols)).first(),
        strict=True,
    )
    return {name: all_dates for name, all_dates in results if all_dates is not None}


def detect_time_columns(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    order_by: str | None = None,
    sample: int = TIME_SAMPLE,
    formats: Sequence[str] = DATE_FORMATS,
) -> list[str]:
    """Return the string columns whose first ``sample`` non-null values all parse as dates.

    Checks ``cols``, or all string columns by default. Rows are sorted by ``order_by`` (default: the
    first column), then by value. Pass ``dates.TIME_FORMATS`` to also match timestamps. Columns are
    checked in a single pass; only those with too few values in the leading rows are rescanned.
    """
    sort_key = named(order_by or df.columns[0])

    def starts_with_dates(name: str) -> bool | None:
        values = df.filter(all_not_null(name)).select(
            sort_key.alias("at"), named(name).alias("text")
        )
        head = values.orderBy(asc_nulls_last("at"), "text").limit(sample)
        return head.agg(
            bool_and(parse_date(F.col("text"), formats).isNotNull())
        ).first()[0]

    string_cols = (
        [name for name, dtype in df.dtypes if dtype == "string"]
        if cols is None
        else cols
    )
    is_time_col = (
        _detect_dates_in_head(df, string_cols, sort_key, sample, formats)
        if len(string_cols) > 1
        else {}
    )
    is_time_col |= map_concurrently(
        df.sparkSession, starts_with_dates, set(string_cols) - is_time_col.keys()
    )
    return [name for name in string_cols if is_time_col[name]]


def _mixed_time_columns(
    tables: Tables, profile: DataFrame, formats: Sequence[str]
) -> list[int]:
    """Return the IDs of columns that start with dates but also contain other text.

    Row order only affects detection in mixed columns, so only those are rescanned.
    """
    mixed_cols = profile.filter(
        F.col("distinct_dates").between(1, F.col("distinct_count") - 1)
    ).collect()

    def detect_in_table(table: str) -> list[str]:
        names = [
            column.column_name for column in mixed_cols if column.table_name == table
        ]
        return detect_time_columns(tables[table], names, formats=formats)

    time_cols = map_concurrently(
        profile.sparkSession,
        detect_in_table,
        {column.table_name for column in mixed_cols},
    )
    return [
        column.column_id
        for column in mixed_cols
        if column.column_name in time_cols[column.table_name]
    ]


def classify_columns(
    tables: Tables, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Extend ``column_profile`` with ``null_pct`` and each column's semantic ``inferred_type``."""
    profile = materialize(column_profile(tables, formats))
    family = F.col("family")
    distinct_count = F.col("distinct_count")
    has_only_dates = (distinct_count > 0) & (F.col("distinct_dates") == distinct_count)
    starts_with_dates = F.col("column_id").isin(
        _mixed_time_columns(tables, profile, formats)
    )
    is_free_text = (distinct_count > MAX_TEXT_CATEGORIES) | (
        F.col("mean_length") > MAX_CATEGORY_LENGTH
    )
    inferred_type = (
        when((family == "time") | has_only_dates | starts_with_dates, "Time")
        .when(
            (family == "number") & (distinct_count <= MAX_NUMERIC_CATEGORIES),
            "Categorical (Numeric)",
        )
        .when(family == "number", "Numerical")
        .when((family == "text") & is_free_text, "Text/ID")
        .when(family == "text", "Categorical")
        .otherwise(F.col("storage_type"))
    )
    null_pct = percent("null_count", "row_count")
    return profile.withColumns({"inferred_type": inferred_type, "null_pct": null_pct})


def schema_report(classified: DataFrame) -> DataFrame:
    """Select the user-facing columns from the output of ``classify_columns``."""
    return classified.select(
        "table_name",
        "column_name",
        "inferred_type",
        "storage_type",
        "null_count",
        "null_pct",
        "distinct_count",
        "sample_value",
    )


def table_overview(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Summarize each table's shape, missing cells and size in MB, by descending row count.

    ``counts`` holds per-table null counts, and ``sizes`` holds each table's size in ``bytes``.
    """
    table_stats = counts.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        count("*").cast("int").alias("column_count"),
        F.sum("null_count").alias("missing_cells"),
        count_if(F.col("null_count") > 0).cast("int").alias("columns_with_missing"),
    )
    sizes_mb = sizes.select(
        "table_name", F.round(F.col("bytes") / 1024**2, 2).alias("size_mb")
    )
    return sort_rows(
        table_stats.join(sizes_mb, "table_name", "left"), ["row_count"], descending=True
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_copies``."""
    return df.groupBy(*map(named, df.columns)).agg(count("*").alias("_copies"))


def hash_long_strings(df: DataFrame) -> DataFrame:
    """Replace strings of 64 bytes or more with their SHA-256 hex digest.

    A digest is longer than any unhashed string, so the two cannot collide.
    """
    string_cols = {name: named(name) for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: when(octet_length(col) < 64, col).otherwise(sha2(col, 256))
            for name, col in string_cols.items()
        }
    )


def duplicate_report(tables: Tables) -> DataFrame:
    """Count exact duplicate rows per table. Three identical rows count as two duplicates."""
    return report_per_table(
        tables,
        lambda df: count_copies(hash_long_strings(df)).agg(
            total("_copies").alias("row_count"),
            total(F.col("_copies") - 1).alias("duplicate_rows"),
            count_if(F.col("_copies") > 1).alias("repeated_rows"),
            zeroifnull(F.max("_copies")).alias("most_copies"),
        ),
    )


def _grain_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    copies = F.col("_copies")
    # Majority vote: a string column is a time column if most of its non-null values parse as dates.
    votes, time_columns = {}, []
    for position, field in enumerate(df.schema):
        column = named(field.name)
        family = _type_family(field.dataType)
        if family == "time":
            time_columns.append(lit(field.name))
        elif family == "text":
            vote = when(parse_date(column).isNotNull(), copies).when(
                column.isNotNull(), -copies
            )
            votes[f"_votes_{position}"] = vote
            time_columns.append(when(F.sum(f"_votes_{position}") > 0, field.name))
    # Hashing keeps grouped rows narrow without affecting votes: long strings and digests aren't dates.
    per_key = (
        count_copies(hash_long_strings(df))
        .groupBy(*map(named, key))
        .agg(
            F.sum(copies).alias("_rows"),
            count("*").alias("_versions"),
            *[F.sum(vote).alias(name) for name, vote in votes.items()],
        )
    )
    return per_key.agg(
        total("_rows").alias("row_count"),
        total(F.col("_rows") - F.col("_versions")).alias("duplicate_rows"),
        count("*").alias("distinct_keys"),
        total(when(any_null(key), F.col("_rows"))).alias("null_key_rows"),
        count_if(F.col("_versions") > 1).alias("conflicting_keys"),
        (count("*") == total("_rows")).alias("key_is_unique"),
        concat_ws(",", *time_columns).alias("time_columns"),
    )


def grain_report(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Report whether each table is unique on its expected key, and list its time columns."""
    stats_by_table = {name: _grain_stats(df, keys[name]) for name, df in tables.items()}
    return labelled_union(stats_by_table, "table_name")


def value_counts(tables_by_column: Tables) -> DataFrame:
    """Return each non-null value's frequency, share and ``place`` by descending frequency.

    ``tables_by_column`` maps each column name to the table that contains it.
    """
    counts_by_column = {
        name: df.filter(all_not_null(name))
        .groupBy(named(name))
        .agg(count("*").alias("_rows"))
        .select(
            named(name).cast("string").alias("value_text"),
            F.col("_rows").alias("frequency"),
        )
        for name, df in tables_by_column.items()
    }
    frequencies = materialize(labelled_union(counts_by_column, "column_name"))
    column_totals = frequencies.groupBy("column_name").agg(
        F.sum("frequency").alias("values")
    )
    return (
        add_row_number(frequencies, [desc("frequency"), "value_text"], ["column_name"])
        .join(broadcast(column_totals), "column_name")
        .withColumn("share", safe_divide("frequency", "values"))
        .select("column_name", "value_text", "frequency", "share", "place")
    )


def distinct_values(df: DataFrame, col: str, order_by: str | None = None) -> DataFrame:
    """Return the distinct values of ``col``, including null, numbered by first occurrence.

    Rows are ordered by ``order_by``, which defaults to the first column.
    """
    first_seen = df.groupBy(named(col).alias("value")).agg(
        F.min(named(order_by or df.columns[0])).alias("first_seen")
    )
    numbered = add_row_number(
        first_seen, [asc_nulls_last("first_seen"), asc_nulls_last("value")]
    )
    return numbered.select("place", F.col("value").cast("string").alias("value_text"))
