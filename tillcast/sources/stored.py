"""Output tables stored as plain Parquet folders, with crash-safe commits.

A table is written to a hidden sibling staging folder and committed by renaming that folder. A small
commit marker file in it records the schema, partitioning and job progress. Nothing is deleted:
previous versions are archived in ``_superseded``, next to the table.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, month, zeroifnull
from pyspark.sql.types import StructType

from tillcast.functions.dates import Period
from tillcast.sources import filesystem
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import materialize

CommitMetadata = Mapping[str, Any]

# Partition columns: a year such as 2022, or a month such as 202203. Null dates map to 0.
YEAR, MONTH = "period_year", "period_month"

_MARKER, _PENDING = "_table.json", "_pending"
_DATA_GLOB = "{part-*,period_*}"


@dataclass(frozen=True)
class _CommitMarker:
    schema: dict[str, Any]
    date_column: str | None
    partition: str | None
    notes: dict[str, Any]

    def period_of(self, date_col: Column | str) -> Column:
        year = F.year(date_col)
        return zeroifnull(
            year if self.partition == YEAR else 100 * year + month(date_col)
        )

    def put_into(self, spark: SparkSession, folder: str) -> None:
        filesystem.write_text(
            spark, child(folder, _MARKER), json.dumps(asdict(self), indent=1)
        )


class StoredTable:
    """A single-writer table that is overwritten in full, optionally partitioned by year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return filesystem.exists(self.spark, child(self.path, _MARKER))

    def notes(self) -> CommitMetadata:
        """Return the last commit's metadata, such as its batch ID, so that a writer can resume."""
        return self._marker(self.path).notes if self.exists() else {}

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``period`` with partition pruning."""
        marker = self._marker(self.path)
        if filesystem.exists(self.spark, child(self.path, _PENDING)):
            raise RuntimeError(
                f"{self.path} is being changed; if its job has stopped, restart it"
            )
        if period is None:
            return self._rows(marker)
        if marker.partition is None:
            raise ValueError(f"The table at {self.path} is not laid out by date")
        bounds = [
            lit(day.isoformat()).cast("date") for day in (period.first, period.last)
        ]
        df = self._rows(
            marker, col(marker.partition).between(*map(marker.period_of, bounds))
        )
        return df.filter(col(marker.date_column).cast("date").between(*bounds))

    def years(self) -> list[int]:
        """List the years that have data in a table written by ``replace``, oldest first."""
        folders = filesystem.find(self.spark, self.path, f"{YEAR}=*")
        return sorted({int(folder.name.partition("=")[2]) for folder in folders} - {0})

    def superseded(self) -> list[str]:
        """List the archived files and partitions that later writes have replaced."""
        versions = filesystem.find(self.spark, self._archive())
        return [
            e.path
            for v in versions
            for e in filesystem.find(self.spark, v.path, _DATA_GLOB)
        ]

    def replace(
        self,
        df: DataFrame,
        date_column: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> "StoredTable":
        """Overwrite the table with ``df``, partitioned by the year of ``date_column`` if given.

        An interrupted job leaves the old table, the new one or, between the two renames, no table.
        """
        self._refuse_other_content()
        partition_col = YEAR if date_column else None
        marker = _CommitMarker(
            df.schema.jsonValue(), date_column, partition_col, dict(notes or {})
        )
        staging_path = self._draft(df, marker)
        if filesystem.exists(self.spark, self.path):
            filesystem.publish(self.spark, self.path, self._archive(uuid4().hex))
        filesystem.publish(self.spark, staging_path, self.path)
        return self

    def annotate(self, notes: CommitMetadata) -> None:
        """Replace the commit metadata without changing the data."""
        replace(self._marker(self.path), notes=dict(notes)).put_into(
            self.spark, self.path
        )

    def _refuse_other_content(self) -> None:
        if not self.exists() and filesystem.find(self.spark, self.path, "[!_.]*"):
            raise FileExistsError(f"{self.path} holds data that another program wrote")

    def _parent_and_name(self) -> list[str]:
        return filesystem.qualify_path(self.spark, self.path).rsplit("/", 1)

    def _archive(self, *names: str) -> str:
        parent, name = self._parent_and_name()
        return child(parent, "_superseded", name, *names)

    def _marker(self, folder: str) -> _CommitMarker:
        if not filesystem.exists(self.spark, child(folder, _MARKER)):
            raise FileNotFoundError(f"No finished table at {folder}")
        return _CommitMarker(
            **json.loads(filesystem.read_text(self.spark, child(folder, _MARKER)))
        )

    def _rows(
        self, marker: _CommitMarker, partition_filter: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(marker.schema)
        if marker.partition is None:
            return self.spark.read.schema(schema).parquet(self.path)
        df = self.spark.read.schema(schema.add(marker.partition, "integer")).parquet(
            self.path
        )
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            marker.partition
        )

    def _draft(self, df: DataFrame, marker: _CommitMarker) -> str:
        (parent, _), partition = self._parent_and_name(), marker.partition
        staging_path = child(parent, f"_draft-{uuid4().hex}")
        if partition:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.withColumn(partition, marker.period_of(marker.date_column))
            df = df.hint("rebalance", partition).sortWithinPartitions(
                partition, marker.date_column
            )
        df.write.parquet(staging_path, partitionBy=partition)
        marker.put_into(self.spark, staging_path)
        return staging_path


class MergedTable(StoredTable):
    """A table partitioned by month, into which streaming and batch jobs merge their changes.

    A merge rewrites only the affected partitions. Its staging folder is first renamed to
    ``_pending`` inside the table, which commits data and metadata atomically. Each partition is
    then moved into place. If the job is interrupted, the next run moves the remaining partitions.
    """

    def notes(self) -> CommitMetadata:
        """Complete any pending merge and return the last commit's metadata."""
        self._finish()
        return super().notes()

    def create_if_missing(self, schema: StructType, date_column: str) -> None:
        """Create an empty table for ``upsert`` and ``accumulate`` if none exists."""
        self._refuse_other_content()
        if not self.exists():
            _CommitMarker(schema.jsonValue(), date_column, MONTH, {}).put_into(
                self.spark, self.path
            )

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Insert the rows of ``changes``, replacing existing rows that match on ``keys``."""

        def merge_fn(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            join_condition = [target_df[key].eqNullSafe(source_df[key]) for key in keys]
            return target_df.join(source_df, join_condition, "left_anti").unionByName(
                source_df
            )

        self._merge(changes, merge_fn, notes)

    def accumulate(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, Callable[[str], Column]],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Merge partial aggregates into the stored ones, with one aggregate function per column."""

        def merge_fn(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            aggs = [
                aggregate(name).cast(source_df.schema[name].dataType).alias(name)
                for name, aggregate in aggregates.items()
            ]
            return (
                target_df.unionByName(source_df)
                .groupBy(*keys)
                .agg(*aggs)
                .select(source_df.columns)
            )

        self._merge(changes, merge_fn, notes)

    def _merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata | None,
    ) -> None:
        self._finish()
        marker = self._marker(self.path)
        source_df = materialize(changes)
        (partitions,) = source_df.agg(
            collect_set(marker.period_of(marker.date_column))
        ).first()
        merged = merge_fn(
            self._rows(marker, col(marker.partition).isin(partitions)), source_df
        )
        marker = replace(
            marker, schema=merged.schema.jsonValue(), notes=dict(notes or {})
        )
        filesystem.publish(
            self.spark, self._draft(merged, marker), child(self.path, _PENDING)
        )
        self._finish()

    def _finish(self) -> None:
        spark = self.spark
        pending = child(self.path, _PENDING)
        if not filesystem.exists(spark, pending):
            return
        existing_names = {
            entry.name for entry in filesystem.find(spark, self.path, _DATA_GLOB)
        }
        pending_names = {
            entry.name for entry in filesystem.find(spark, pending, _DATA_GLOB)
        }
        archive = self._archive(uuid4().hex)
        filesystem.move_entries(
            spark, self.path, archive, existing_names & pending_names
        )
        filesystem.move_entries(spark, pending, self.path, pending_names)
        self._marker(pending).put_into(spark, self.path)
        filesystem.publish(spark, pending, child(archive, "_merge"))
