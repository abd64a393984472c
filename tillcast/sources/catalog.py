"""Read the retail tables from a directory using their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillcast.concurrency import map_concurrently
from tillcast.functions.columns import all_not_null
from tillcast.skew import HotKeys, repartition_by_row_count
from tillcast.sources import csv_files, filesystem, parquet_files
from tillcast.sources.schemas import (
    BUSINESS_TABLES,
    FREE_TEXT_TABLES,
    TABLES,
    KeyRule,
    TableSpec,
    empty_frame,
)


class MissingInputError(ValueError):
    """Raised when a required table or column is missing."""


def require_columns(
    source: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    """Raise an error listing any missing columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in actual}
    if missing := [name for name in required if name.lower() not in available]:
        raise MissingInputError(f"{source} lacks {', '.join(missing)}")


def _deduplicate(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.key_rule is KeyRule.UNIQUE:
        return df
    if spec.key_rule is KeyRule.COPIES:
        # These keys are never null. The explicit filter stops a later join from pushing a not-null
        # filter into just one branch of the plan, which would prevent reuse of this shuffle.
        return df.filter(all_not_null(*spec.key)).dropDuplicates(list(spec.key))
    return df.distinct()


class Catalog:
    """A directory of tables, each a ``<name>.parquet`` or ``<name>.csv`` file or subdirectory.

    Each table is opened once, so its file listing is fixed at first access.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir)
        self._opened: dict[str, DataFrame] = {}
        self._hot_keys: dict[str, HotKeys] = {}

    def _find(self, name: str) -> str | None:
        paths = (
            filesystem.child(self.folder, f"{name}.{ext}") for ext in ("parquet", "csv")
        )
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )

    def names(self) -> list[str]:
        """List the declared tables that exist in the directory."""
        return [name for name in TABLES if self._find(name)]

    def path(self, name: str) -> str:
        """Return the table's path, or raise ``MissingInputError`` if it does not exist."""
        if path := self._find(name):
            return path
        raise MissingInputError(f"table {name} is missing from {self.folder}")

    def raw(self, name: str) -> DataFrame:
        """Read a table without deduplicating it. Raise if a validated file is missing a column."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = TABLES[name].schema
        if path.endswith(".csv"):
            text_df = csv_files.read_text_columns(
                self.spark, path, name in FREE_TEXT_TABLES
            )
            require_columns(f"table {name}", text_df.columns, schema.names)
            return csv_files.apply_schema(text_df, schema)
        df = self.spark.read.schema(schema).parquet(path)
        for file in parquet_files.find_files_to_validate(df, path):
            file_columns = parquet_files.read_footer_columns(self.spark, file)
            require_columns(f"in {file}, table {name}", file_columns, schema.names)
        return df

    def raw_or_empty(self, name: str) -> DataFrame:
        """Read an optional table with ``raw``, returning an empty DataFrame if it is missing."""
        return (
            self.raw(name)
            if self._find(name)
            else empty_frame(self.spark, TABLES[name].schema)
        )

    def raw_tables(
        self, names: Iterable[str] = BUSINESS_TABLES
    ) -> dict[str, DataFrame]:
        """Return the requested raw tables, keyed by name."""
        return {name: self.raw(name) for name in names}

    def distinct(self, name: str) -> DataFrame:
        """Read and deduplicate a table using the cheapest strategy its key rule allows.

        When the key identifies duplicates, only key columns are compared, so unused columns are
        neither read nor shuffled. Partial aggregation drops duplicates before the shuffle.
        """
        return _deduplicate(self.raw(name), TABLES[name])

    def clustered(self, name: str, keep_copies: bool = False) -> DataFrame:
        """Like ``distinct``, but partitioned by the first key column (order, product or store).

        If that column is not skewed, a single shuffle serves both deduplication and downstream
        joins, windows and aggregations. In a time series table with one row per key and date, only
        duplicates can cause skew, so a skewed one is deduplicated first to bound partition sizes.
        Set ``keep_copies`` to skip deduplication.
        """
        spec, df = TABLES[name], self.raw(name)
        partition_key = spec.key[0]
        hot_keys = HotKeys(df, spec.key[:1])
        is_time_series = spec.key_rule is KeyRule.COPIES and len(spec.key) > 1
        if is_time_series and not keep_copies and hot_keys.has_hot_value(partition_key):
            return repartition_by_row_count(
                _deduplicate(df, spec), hot_keys.row_count(), partition_key
            )
        df = hot_keys.partition_if_even(df, partition_key)
        return df if keep_copies else _deduplicate(df, spec)

    def lines_and_orders(self) -> tuple[DataFrame, DataFrame]:
        """Return deduplicated order lines and orders, co-partitioned by order ID unless skewed.

        With mismatched partitioning, their join would reshuffle one side into a few large tasks.
        """
        names = "order_items", "shop_orders"
        row_count = max(self.hot_keys(name).row_count() for name in names)

        def load_partitioned(name: str) -> DataFrame:
            df = self.hot_keys(name).partition_if_even(
                self.raw(name), "order_id", row_count
            )
            return _deduplicate(df, TABLES[name])

        return tuple(map_concurrently(self.spark, load_partitioned, names).values())

    def hot_keys(self, name: str) -> HotKeys:
        """Return the table's cached ``HotKeys``, which lazily samples only the key columns."""
        if name not in self._hot_keys:
            self._hot_keys[name] = HotKeys(self.raw(name), TABLES[name].key)
        return self._hot_keys[name]

    def require(self, names: Iterable[str] = BUSINESS_TABLES) -> None:
        """Raise an error listing any missing tables and columns. Reads only footers and headers."""
        results = map_concurrently(self.spark, self._problem, names)
        if errors := [error for error in results.values() if error]:
            raise MissingInputError("; ".join(errors))

    def _problem(self, name: str) -> str | None:
        try:
            if (path := self.path(name)).endswith(".csv"):
                header = csv_files.read_header(self.spark, path)
                require_columns(f"table {name}", header, TABLES[name].schema.names)
            else:
                self.raw(name)
        except MissingInputError as error:
            return str(error)
        return None
