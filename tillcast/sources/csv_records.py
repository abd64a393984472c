"""Parallel reader for CSV files whose quoted values may contain line breaks.

A task that starts in the middle of a file can't tell whether it is inside a quoted field. However,
any range of lines has a simple state transition: for each of the two start states (inside or
outside quotes), it ends either inside or outside quotes.

1. Read the file as lines, in blocks, and stage each line with its state transition.
2. Compose the transitions within each block, then across the blocks of each file. The resulting
   small table records which blocks start inside quotes and where their first record began.
3. Shuffle each line to the block in which its record began, and concatenate the lines into records.

Quoting follows RFC 4180, and records end in LF or CRLF. A quote in the middle of a field, as in
``32" waist``, is a literal character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillcast.functions.csv_text import unquote
from tillcast.operators.joins import join_stats
from tillcast.sources.scratch import staged

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"[^,]*+|[^",][^,]*+|)'
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, meaning it is truncated or not valid CSV."""


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its position and whether it ends inside quotes for each start state."""
    text = col("value")
    has_quote = text.contains('"')
    return spark.read.text(str(path), lineSep="\n").select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_line"),
        text.isin("", "\r").alias("_is_empty"),
        (has_quote & text.rlike(_ENDS_INSIDE_QUOTES)).alias("_from_outside"),
        (~has_quote | concat(lit('"'), text).rlike(_ENDS_INSIDE_QUOTES)).alias(
            "_from_inside"
        ),
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines. The scan stops at the first match."""
    lines = spark.read.text(str(path), lineSep="\n")
    text = col("value")
    return not lines.filter(
        text.contains('"') & text.rlike(_ENDS_INSIDE_QUOTES)
    ).isEmpty()


def _with_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``_starts_inside`` and ``_ends_inside`` to consecutive segments (lines or blocks).

    A segment preserves the quote state, flips it, or resets it to a fixed value. The current state
    is therefore the value of the last reset, inverted once for each flip since then.
    """
    from_outside = col("_from_outside")
    from_inside = col("_from_inside")
    flip_count = count_if(from_outside & ~from_inside).over(window)
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") + col("_flips")
    )
    parity = zeroifnull(last(reset_offset, ignorenulls=True).over(window)) + col(
        "_flips"
    )
    return (
        segments.withColumn("_flips", flip_count)
        .withColumn("_ends_inside", parity % 2 == 1)
        .withColumn("_starts_inside", lag("_ends_inside", default=False).over(window))
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's quote states and the bounds of any record that continues into it.

    ``_opened_in`` is the block where that record began, and ``_closes`` is the line that ends it.
    """
    line = col("_line")
    from_outside = col("_from_outside")
    from_inside = col("_from_inside")
    reset_line = when(from_outside == from_inside, line)
    block_stats = lines.groupBy("_file", "_block").agg(
        coalesce(F.max(reset_line), lit(-1)).alias("_settled_at"),
        max_by(from_outside, reset_line).alias("_settled"),
        collect_list(when(from_outside & ~from_inside, line)).alias("_flipping"),
        F.min(when(~from_inside, line)).alias("_closes"),
        F.min(when(~col("_is_empty"), line)).alias("_first_text"),
    )
    flipped = (
        size(F.filter("_flipping", lambda line_id: line_id > col("_settled_at"))) % 2
        == 1
    )
    transitions = {
        "_from_outside": coalesce("_settled", lit(False)) != flipped,
        "_from_inside": coalesce("_settled", lit(True)) != flipped,
    }
    file_window = Window.partitionBy("_file").orderBy("_block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    start_block = when(
        ~col("_starts_inside") | col("_closes").isNotNull(), col("_block")
    )
    return _with_quote_states(block_stats.withColumns(transitions), file_window).select(
        *("_file", "_block", "_starts_inside", "_ends_inside", "_closes"),
        F.max(start_block).over(preceding_window).alias("_opened_in"),
        first("_first_text", ignorenulls=True).over(file_window).alias("_header"),
    )


def _assemble_records(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Concatenate lines into one ``value`` per non-header record, keeping ``partition_cols``."""
    blocks = staged(_blocks(lines))
    last_blocks = blocks.groupBy("_file").agg(
        max_by("_ends_inside", "_block").alias("is_open")
    )
    if unclosed := last_blocks.filter("is_open").first():
        raise UnclosedQuoteError(f"{unclosed['_file']} ends inside a quoted value")

    line = col("_line")
    is_continuation = col("_starts_inside") & (line <= coalesce("_closes", line))
    start_block = when(is_continuation, col("_opened_in")).otherwise(col("_block"))
    assigned_lines = join_stats(lines, blocks, ["_file", "_block"]).withColumn(
        "_home", start_block
    )
    block_window = Window.partitionBy("_file", "_home").orderBy("_block", "_line")
    first_line = F.max(when(~col("_starts_inside"), line)).over(block_window)
    sorted_lines = sort_array(collect_list(struct("_block", "_line", "value")))
    return (
        _with_quote_states(assigned_lines, block_window)
        .withColumn("_record", first_line)
        .filter(col("_starts_inside") | ~col("_is_empty"))
        .filter(col("_record") != col("_header"))
        .groupBy("_file", "_home", "_record", *partition_cols)
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV file with a header, or a folder of them, into string columns named ``columns``.

    Files are split like any text file, and the result doesn't depend on the split boundaries.
    Empty lines are skipped, missing fields are null and extra fields are dropped. Partition
    columns come last and keep their types.
    """
    partition_cols = spark.read.text(str(path)).columns[1:]
    records = _assemble_records(staged(_read_lines(spark, path)), partition_cols)
    text = col("value")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    fields = regexp_extract_all(concat(stripped, lit(",")), lit(f"({_FIELD}),"))

    def parse_field(position: int) -> Column:
        field = get("_fields", position)
        return when(field.endswith('"'), unquote(field)).otherwise(field)

    values = map(parse_field, range(len(columns) - len(partition_cols)))
    return (
        records.withColumn("_fields", fields)
        .select(*values, *partition_cols)
        .toDF(*columns)
    )
