"""CSV files with a header: typed reads, table discovery and export."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StructType

from tillcast.concurrency import map_concurrently
from tillcast.functions import csv_text
from tillcast.functions.columns import named
from tillcast.functions.csv_text import TextType
from tillcast.functions.dates import parse_date
from tillcast.sources import csv_records, filesystem
from tillcast.sources.scratch import new_scratch_path

# RFC 4180: quotes are escaped by doubling; whitespace and backslashes are literal characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INFERRED_TYPES = (
    csv_text.INTEGER,
    csv_text.SCIENTIFIC,
    csv_text.DATE,
    csv_text.TIMESTAMP,
    csv_text.BOOLEAN,
)
_INFERENCE_SAMPLE_ROWS = 200


def _read_native_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read with Spark's built-in CSV reader, which can't split files in multiline mode."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(str(path))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a file or folder, reading only its first record."""
    return _read_native_csv(spark, path, multiline=True).columns


def _needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds ``spark.sql.files.maxPartitionBytes``."""
    limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        not filesystem.list_files(spark, str(path))
        .filter(col("length") > limit)
        .isEmpty()
    )


def normalize_nulls(raw_df: DataFrame) -> DataFrame:
    """Cast all columns, including partition columns, to string and set missing values to null."""
    string_cols = [
        csv_text.missing_to_null(named(name).cast("string")) for name in raw_df.columns
    ]
    return raw_df.select(*string_cols).toDF(*raw_df.columns)


def read_text_columns(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read all columns as strings, converting missing-value markers to null.

    Large files are read in parallel. If their values contain line breaks, this requires staging the
    lines and a shuffle. Pass ``multiline=False`` to skip the check when line breaks can't occur.
    """
    if multiline and _needs_splitting(spark, path):
        multiline = csv_records.has_quoted_line_breaks(spark, path)
        if multiline:
            return normalize_nulls(
                csv_records.read_records(spark, path, read_header(spark, path))
            )
    return normalize_nulls(_read_native_csv(spark, path, multiline))


def _narrowest_types(
    raw_df: DataFrame, candidates: Mapping[str, Sequence[TextType]]
) -> dict[str, TextType | None]:
    """Map each column to its first candidate type that fits all values, or None if all are null."""
    masks = [
        zeroifnull(bit_or(csv_text.type_bit(named(c), t)))
        for c, t in candidates.items()
    ]
    type_names = raw_df.agg(array(*masks).alias("bits")).select(
        *[
            csv_text.common_type(col("bits")[i], t)
            for i, t in enumerate(candidates.values())
        ]
    )
    by_name = {
        text_type.name: text_type for text_type in (*_INFERRED_TYPES, csv_text.TEXT)
    }
    return dict(zip(candidates, map(by_name.get, type_names.first()), strict=True))


def _candidate_types(sample_type: TextType | None) -> list[TextType]:
    """Return the types still possible for a column whose sample was inferred as ``sample_type``."""
    return [
        t
        for t in _INFERRED_TYPES
        if sample_type is None or sample_type in (t, *t.includes)
    ]


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values.

    The first rows are sampled only to eliminate candidates, so the full scan tests few or no types.
    """
    all_candidates = dict.fromkeys(raw_df.columns, _INFERRED_TYPES)
    sample_types = _narrowest_types(
        raw_df.limit(_INFERENCE_SAMPLE_ROWS), all_candidates
    )
    candidates = {
        c: remaining
        for c, t in sample_types.items()
        if (remaining := _candidate_types(t))
    }
    types = _narrowest_types(raw_df, candidates) if candidates else {}
    return raw_df.select(
        *[
            (types.get(c) or csv_text.TEXT).convert(named(c)).alias(c)
            for c in raw_df.columns
        ]
    )


def _cast_to_declared_type(name: str, data_type: DataType) -> Column:
    """Cast a string column to its declared type, failing the read on an invalid value."""
    text = named(name)
    value = (
        parse_date(text)
        if isinstance(data_type, DateType)
        else text.try_cast(data_type)
    )
    error_message = concat(
        lit(f"{name} must be {data_type.simpleString()} but holds: "), text
    )
    return coalesce(value, when(text.isNotNull(), raise_error(error_message))).alias(
        name
    )


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the string columns named in ``schema`` and cast them to their declared types."""
    return raw_df.select(
        *[_cast_to_declared_type(field.name, field.dataType) for field in schema]
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of them, as one table. Rows containing only commas are kept.

    With ``schema``, columns are matched by header name. Without it, one extra pass infers
    the types from all values.
    """
    raw_df = read_text_columns(spark, path, multiline)
    return infer_types(raw_df) if schema is None else apply_schema(raw_df, schema)


def read_series(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Read a time series CSV. ``date_col`` must contain dates; the other types are inferred."""
    df = read_table(spark, path, multiline=False)
    if dict(df.dtypes).get(date_col) in ("date", "timestamp_ntz"):
        return df.withColumn(date_col, named(date_col).cast("date"))
    unparsed_df = df.withColumn(date_col, named(date_col).cast("string"))
    return unparsed_df.withColumn(
        date_col, _cast_to_declared_type(date_col, DateType())
    )


def find_tables(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    names: Sequence[str] | None = None,
) -> dict[str, str]:
    """Map the name (without extension) of each table directly inside ``folder`` to its path."""
    entries = filesystem.find(spark, folder, pattern)
    paths = {
        e.name.rsplit(".", 1)[0]: e.path
        for e in entries
        if not e.name.startswith(("_", "."))
    }
    if names is None:
        return paths
    if missing := [name for name in names if name not in paths]:
        raise FileNotFoundError(f"{folder} has no table {', '.join(missing)}")
    return {name: paths[name] for name in names}


def discover_tables(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    names: Sequence[str] | None = None,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Read every table returned by ``find_tables``, inferring its schema."""
    paths = find_tables(spark, folder, pattern, names)
    return map_concurrently(
        spark, lambda name: read_table(spark, paths[name], None, multiline), paths
    )


def new_export_path(output_dir: str, name: str) -> str:
    """Return a unique, timestamped path in ``output_dir`` so exports never overwrite each other."""
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")
    return filesystem.child(output_dir, f"{name}-{timestamp}-{uuid4().hex[:8]}")


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new folder of CSV files with headers, in a format that round-trips losslessly."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(str(path))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export of dates and numbers in parallel, applying ``schema`` by position."""
    return (
        spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
        .schema(schema)
        .csv(str(path))
    )


def format_doubles(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Format doubles as fixed-point strings; Spark would write ten million as ``1.0E7``."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    fmt = f"%.{decimals}f"
    return df.withColumns(
        {
            c: when(named(c).isNotNull(), format_string(fmt, named(c)))
            for c in double_cols
        }
    )


def write_forecast(forecast: DataFrame, path: str, key_columns: int = 1) -> None:
    """Write a single CSV file sorted by its first ``key_columns`` columns, such as the date.

    A single task writes the file, so use this only for one or a few series. The write is atomic: a
    temporary file is renamed to ``path``, so an interrupted job never leaves partial output there.
    """
    spark = forecast.sparkSession
    staging = new_scratch_path(spark, "forecast-file")
    write_csv(
        forecast.repartition(1).sortWithinPartitions(forecast.columns[:key_columns]),
        staging,
    )
    (part_file,) = filesystem.find(spark, staging, "part-*.csv")
    filesystem.copy_file(spark, part_file.path, path)
