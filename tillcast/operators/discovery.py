"""Discover unique keys and foreign keys from table values alone.

Duplicate rows count once. Long strings are compared by SHA-256, and all other values exactly.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, batched, starmap

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tillcast.concurrency import map_concurrently
from tillcast.functions.columns import any_null, all_not_null, named
from tillcast.functions.numbers import safe_divide
from tillcast.operators.profiling import Tables, hash_long_strings
from tillcast.operators.reshape import labelled_union, stack_rows, union_all
from tillcast.skew import repartition_by_row_count, partition_if_even
from tillcast.sources.literals import literal_frame
from tillcast.sources.scratch import staged

# A subset of a table's columns, identified by index.
ColumnSet = frozenset[int]

# Sample size for the initial search. Sampling only saves passes: keys are validated on all rows.
SAMPLE_ROWS = 20_000
# Candidate keys checked per pass, and duplicate hashes per candidate whose rows are inspected.
_SETS_PER_PASS, _EXAMPLES = 64, 200
# Candidates are screened on 1 in N hashes before full validation. Unlike row sampling, this keeps
# both rows of a duplicate pair, so nearly all non-unique ones are pruned without a full shuffle.
_SCREENING_STEP = 32


class _StagedRows:
    """A ``staged`` DataFrame with row and null counts observed on write to avoid rescanning."""

    def __init__(self, df: DataFrame) -> None:
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.count(when(any_null(df.columns), 1)).alias("rows_with_nulls"),
            *[F.count(when(isnull(name), 1)).alias(name) for name in df.columns],
        )
        self.frame = staged(observed_df)
        self._counts = observation.get

    def count(self) -> int:
        """Return the row count."""
        return self._counts["rows"]

    def null_rows(self, names: Sequence[str]) -> int | None:
        """Return the count of rows with a null in these columns, or None if it requires a scan."""
        cols_with_nulls = {name for name in self.frame.columns if self._counts[name]}
        if cols_with_nulls.issubset(names):
            return self._counts["rows_with_nulls"]
        if len(cols_with_nulls.intersection(names)) <= 1:
            return sum(self._counts[name] for name in names)
        return None


def _refine_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, num_cols: int
) -> set[ColumnSet]:
    """The smallest sets that may still be unique, once two rows agree in some columns."""
    remaining = {columns for columns in candidates if not columns <= agree_set}
    differing_cols = set(range(num_cols)) - agree_set
    extended = {
        columns | {idx} for columns in candidates - remaining for idx in differing_cols
    }
    return remaining | {
        new for new in extended if not any(columns <= new for columns in remaining)
    }


def _hashed(rows: DataFrame, candidates: Sequence[ColumnSet]) -> DataFrame:
    """Emit each ``row`` once per ``candidate`` index, with a ``hash`` of that key's values."""
    # Spark's hash functions skip nulls. Hashing each column first preserves null positions.
    hashed_df = rows.select(
        struct("*").alias("row"), *[xxhash64(c).alias(c) for c in rows.columns]
    )
    hashes = [
        xxhash64(*[rows.columns[i] for i in sorted(columns)]) for columns in candidates
    ]
    return hashed_df.select(
        "row", posexplode(array(*hashes)).alias("candidate", "hash")
    )


def _find_agree_sets(
    rows: DataFrame, candidates: Sequence[ColumnSet], duplicates: DataFrame
) -> set[ColumnSet]:
    """Return the sets of matching columns for row pairs with duplicate candidate key values.

    Hash collisions are excluded. The result size is bounded by column count, not row count.
    """
    key_cols = [
        when(col("candidate").isin(candidate_ids), col("row")[name]).alias(name)
        for col_idx, name in enumerate(rows.columns)
        if (
            candidate_ids := [
                i for i, columns in enumerate(candidates) if col_idx in columns
            ]
        )
    ]
    match_flags = array(
        *[col("one")[name].eqNullSafe(col("other")[name]) for name in rows.columns]
    )
    flags_df = (
        _hashed(rows, candidates)
        .join(duplicates, ["candidate", "hash"], "left_semi")
        .groupBy("candidate", *key_cols)
        .agg(
            F.min("row").alias("one"),
            F.max("row").alias("other"),
            F.count("*").alias("rows"),
        )
        .filter(col("rows") > 1)
        .select(match_flags)
        .distinct()
    )
    return {
        frozenset(i for i, equal in enumerate(flags) if equal)
        for (flags,) in flags_df.collect()
    }


def _refutations(
    rows: _StagedRows, candidates: Sequence[ColumnSet], step: int = 1
) -> set[ColumnSet]:
    """Return column sets on which two rows match. Each non-unique candidate is a subset of one.

    Only hashes are shuffled, and a candidate with no duplicate hash is unique. For the rest, a
    sample of duplicate hashes nearly always yields true duplicates. If it contains only collisions,
    all duplicate hashes are checked. Only hashes divisible by ``step`` are compared, so a step
    above 1 may miss duplicates.
    """
    hashes = _hashed(rows.frame, candidates).filter(col("hash") % step == 0)
    # Few duplicate hashes remain after the sample pass, so map-side aggregation would only spill.
    if (row_count := rows.count()) > 2 * SAMPLE_ROWS:
        hashes = repartition_by_row_count(
            hashes, row_count * len(candidates) // step, "candidate", "hash"
        )
    counts = hashes.groupBy("candidate", "hash").count()
    duplicates = counts.filter(col("count") > 1).drop("count")
    row_num = (
        row_number().over(Window.partitionBy("candidate").orderBy("hash")).alias("turn")
    )
    samples = (
        duplicates.select("*", row_num)
        .filter(col("turn") <= _EXAMPLES)
        .drop("turn")
        .collect()
    )
    if not samples:
        return set()
    sample_df = literal_frame(
        rows.frame.sparkSession, samples, candidate="int", hash="long"
    )
    agree_sets = _find_agree_sets(rows.frame, candidates, broadcast(sample_df))
    sampled_ids = {sample.candidate for sample in samples}
    if unresolved_ids := [
        i for i in sampled_ids if not any(candidates[i] <= cols for cols in agree_sets)
    ]:
        agree_sets |= _find_agree_sets(
            rows.frame,
            candidates,
            duplicates.filter(col("candidate").isin(unresolved_ids)),
        )
    return agree_sets


def _search_unique_keys(
    rows: _StagedRows, candidates: set[ColumnSet], step: int = 1
) -> set[ColumnSet]:
    """Extend the candidates level by level until all are unique over the deduplicated rows.

    A row pair that violates one candidate also rules out every subset of its matching columns, so
    most column sets are pruned without being checked.
    """
    num_cols = len(rows.frame.columns)
    checked = {frozenset(range(num_cols))}
    while pending := sorted(candidates - checked, key=sorted):
        for batch in batched(pending, _SETS_PER_PASS):
            for agree_set in sorted(
                _refutations(rows, batch, step), key=len, reverse=True
            ):
                candidates = _refine_candidates(candidates, agree_set, num_cols)
        checked.update(pending)
    return candidates


def _describe_keys(
    rows: _StagedRows, keys: set[ColumnSet], labels: Sequence[str]
) -> DataFrame:
    """Return one summary row per key, using ``labels`` to name the key's columns."""
    key_stats, cols_to_scan = {}, set()
    for key in sorted(map(sorted, keys)):
        names = [rows.frame.columns[idx] for idx in key]
        if (null_count := rows.null_rows(names)) is None:
            cols_to_scan.update(names)
            null_rows = count_if(any_null(names))
        else:
            null_rows = lit(null_count).cast("long")
        key_stats[",".join(labels[idx] for idx in key)] = {
            "column_count": lit(len(key)),
            "distinct_rows": lit(rows.count()).cast("long"),
            "null_key_rows": null_rows,
        }
    # If all null counts are already known, the filter is a constant and no files are read.
    null_rows_df = rows.frame.filter(any_null(sorted(cols_to_scan)))
    return null_rows_df.agg(stack_rows("key_columns", key_stats)).filter(
        col("distinct_rows") > 0
    )


def find_minimal_keys(df: DataFrame, trial_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Find every column set that uniquely identifies rows and has no unique proper subset.

    Comparisons are null-safe. Returns ``key_columns`` (comma-separated, in table order), their
    ``column_count``, the table's ``distinct_rows``, and ``null_key_rows`` (distinct rows with a
    null in the key). An empty table has no keys; in a single-row table every column is a key.
    """
    renamed_df = hash_long_strings(df).toDF(
        *[f"c{idx}" for idx in range(len(df.columns))]
    )
    rows = _StagedRows(partition_if_even(renamed_df, "c0").distinct())
    keys = {frozenset([idx]) for idx in range(len(df.columns))}
    if rows.count() > 2 * trial_rows:
        # A single task reads only these rows. Adjacent rows also match more often than random ones.
        keys = _search_unique_keys(
            _StagedRows(rows.frame.coalesce(1).limit(trial_rows)), keys
        )
        keys = _search_unique_keys(rows, keys, _SCREENING_STEP)
    return _describe_keys(rows, _search_unique_keys(rows, keys), df.columns)


def discover_keys(tables: Tables) -> DataFrame:
    """Run ``find_minimal_keys`` on each table and union the results, labelled by ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    keys = map_concurrently(spark, lambda name: find_minimal_keys(tables[name]), tables)
    return labelled_union(keys, "table_name")


def _joinable_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType | StringType)
    ]


def _unpivot_joinable_values(df: DataFrame, first_number: int) -> DataFrame:
    """Unpivot non-null joinable values of distinct rows into ``(column, integer, text)`` rows."""
    struct_type = "struct<column: int, integer: long, text: string>"
    dtypes = dict(df.dtypes)

    def to_struct(col_id: int, name: str) -> Column:
        value, null = named(name), lit(None)
        integer, text = (null, value) if dtypes[name] == "string" else (value, null)
        return struct(lit(col_id), integer, text).cast(struct_type)

    structs = array(
        *starmap(to_struct, enumerate(_joinable_columns(df), first_number))
    ).cast(f"array<{struct_type}>")
    values = hash_long_strings(df).distinct().select(inline(structs))
    return values.filter(all_not_null("integer") | all_not_null("text"))


def discover_foreign_keys(
    tables: Tables, min_coverage: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Find columns whose values nearly all occur in a unique column of another table.

    Only integer and string columns are considered, and integers never match strings. A parent
    column has no duplicate values. A child column references it if at least ``min_coverage`` of its
    non-null rows (``child_rows``) are ``matched_rows``. ``orphan_values`` counts its distinct
    unmatched values. Column names are ignored, so small integers can produce false positives.

    To avoid pairwise joins, all values are grouped once to collect the set of columns containing
    each value. Coverage for every column pair is derived from the few distinct sets that result.
    """
    columns = [
        (table, name) for table, df in tables.items() for name in _joinable_columns(df)
    ]
    col_offsets = accumulate(
        (len(_joinable_columns(df)) for df in tables.values()), initial=0
    )
    values = union_all(map(_unpivot_joinable_values, tables.values(), col_offsets))
    column_counts = sort_array(collect_list(struct("column", "count"))).alias("holders")
    overlaps = staged(
        values.groupBy("integer", "text", "column")
        .count()
        .groupBy("integer", "text")
        .agg(column_counts)
        .select(col("holders.column").alias("columns"), inline("holders"))
        .groupBy("columns", "column")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("values"))
    )
    sum_exprs = F.sum("rows").alias("rows"), F.sum("values").alias("values")
    lookup_rows = [(col_id, *column) for col_id, column in enumerate(columns)]
    schema = {"column": "int", "table": "string", "name": "string"}
    column_lookup = literal_frame(values.sparkSession, lookup_rows, **schema)
    totals = overlaps.groupBy("column").agg(*sum_exprs).join(column_lookup, "column")
    child, parent = col("child"), col("parent")
    numerator, denominator = min_coverage.as_integer_ratio()
    return (
        overlaps.withColumn("other", explode("columns"))
        .groupBy("column", "other")
        .agg(*sum_exprs)
        .join(totals.select("column", struct("*").alias("child")), "column")
        .join(
            totals.select(col("column").alias("other"), struct("*").alias("parent")),
            "other",
        )
        .filter(
            (parent["rows"] == parent["values"]) & (parent["table"] != child["table"])
        )
        .filter(col("rows") * denominator >= child["rows"] * numerator)
        .select(
            child["table"].alias("child_table"),
            child["name"].alias("child_column"),
            parent["table"].alias("parent_table"),
            parent["name"].alias("parent_column"),
            child["rows"].alias("child_rows"),
            col("rows").alias("matched_rows"),
            (child["values"] - col("values")).alias("orphan_values"),
            safe_divide("rows", child["rows"]).alias("coverage"),
        )
    )
