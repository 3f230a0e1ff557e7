"""Parquet tables with a declared schema, modified only through Spark's own writers.

Updates use dynamic partition overwrite: Spark stages the new content of a partition and commits
it once the whole job has succeeded, so a lost executor or a failed job leaves the table
unchanged. Only ``replace``, intended for tables that can be rebuilt, truncates it first.
Unaffected partitions are not listed, read or written. A table supports one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.keyed import null_safe_join, last_per_key
from txrisk.operators.skew import semi_join_on_keys
from txrisk.runtime import checkpoint, measured, create_metadata_df
from txrisk.schemas import LAST_INCREMENT, Columns, to_ddl
from txrisk.session import partitioned_write
from txrisk.sources import filesystem

# Writes to more partitions than this are shuffled by partition first to avoid small files.
MAX_FILES_PER_TASK = 4
# Concurrent file writers let a task write its first few partitions without sorting by partition.
UNSORTED_WRITE_CONFIG = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_FILES_PER_TASK)
}
INCREMENTS_PER_COMPACTION = 16
ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
PARTITION_VALUE_PARSERS = {"bigint": int, "date": date.fromisoformat, "string": str}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, optionally computed from the SQL expression ``derived_from``."""

    name: str
    sql_type: str
    derived_from: str | None = None

    @property
    def value(self) -> Column:
        """The expression that computes a row's partition value."""
        return F.expr(f"CAST({self.derived_from or self.name} AS {self.sql_type})")


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``. Updates by ``keys`` require partitioning derived from them."""

    spark: SparkSession
    path: str
    columns: Columns
    partitioning: Partitioning | None = None
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self.path)

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        filesystem.make_dirs(self.spark, self.path)
        return self

    def recreate(self) -> None:
        """Drop the table if it exists and recreate it empty."""
        self.replace(create_metadata_df(self.spark, [], self.columns))

    def clear(self) -> None:
        """Ensure the table exists and is empty. No Spark job runs for a new table."""
        if filesystem.list_entry_names(self.spark, self.create().path):
            self.recreate()

    def partitions(self) -> list[Any]:
        """Return the sorted partition values from the directory listing, without reading data."""
        prefix = f"{self.partitioning.name}="
        parse = PARTITION_VALUE_PARSERS[self.partitioning.sql_type]
        names = filesystem.list_entry_names(self.spark, self.path)
        return sorted(
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def has_partition(self, value: Any) -> bool:
        """Return whether the partition directory for ``value`` exists."""
        return filesystem.exists(self.spark, self._folder(value))

    def mark(self, name: str) -> filesystem.PersistentMarker:
        """Return a numeric marker, stored next to the table so that it survives overwrites."""
        return filesystem.PersistentMarker(
            self.spark, filesystem.join(f"{self.path}.marks", name)
        )

    def generation(self) -> int:
        """Return the generation counter, which changes whenever :meth:`revising` is used."""
        return self.mark("generation").get() or 0

    @contextmanager
    def revising(self) -> Iterator[None]:
        """Signal to readers that assume an append-only table that the block modifies its rows."""
        self.mark("generation").set(self.generation() + 1)
        yield
        self.mark("generation").set(self.generation() + 1)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those directories are listed."""
        filesystem.require_exists(self.spark, self.path, "table")
        reader = self.spark.read.schema(self._stored_schema())
        paths = [self.path]
        if partitions is not None:
            reader = reader.option("basePath", self.path)
            paths = [
                self._folder(value)
                for value in filter(self.has_partition, set(partitions))
            ]
        if not paths:
            return create_metadata_df(self.spark, [], self.columns)
        return reader.parquet(*map(filesystem.literal, paths)).selectExpr(*self.columns)

    def read_stream(self, **options: Any) -> DataFrame:
        """Stream rows as they are appended, passing ``options`` to Spark's file source."""
        filesystem.require_exists(self.spark, self.path, "table")
        reader = self.spark.readStream.schema(self._stored_schema()).options(**options)
        return reader.parquet(filesystem.literal(self.path)).selectExpr(*self.columns)

    def padded(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with any missing table columns added as nulls."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        return df.selectExpr("*", *(f"NULL AS {name}" for name in missing_columns))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table.

        Each call uses its own attempt id. With the default id, Hadoop would also commit output
        left behind by the completed tasks of a killed job.
        """
        writer = self._writer(rows).option(ATTEMPT_ID_KEY, secrets.randbelow(2**31))
        with partitioned_write(self.spark):
            writer.mode("append").parquet(self.path)

    def record(
        self, entries: Sequence[Mapping[str, Any]], partition: str | None = None
    ) -> None:
        """Append a few log ``entries`` atomically by writing them as a single file.

        Concurrent writers are safe as long as they target different partitions.
        """
        entries_df = create_metadata_df(
            self.spark, entries, self._data_columns()
        ).coalesce(1)
        entries_df.write.mode("append").parquet(
            self._folder(partition) if partition else self.path
        )

    def replace(self, rows: DataFrame, gather: bool = False) -> None:
        """Overwrite the whole table with ``rows``, which must not be read from this table.

        ``gather`` shuffles them by partition first, so that no task writes to all partitions.
        """
        self._overwrite(rows, "static", gather)

    def swap(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but keep the old partitions until all new ones are written."""
        self.rewrite(self.partitions(), rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. The rows may be read from this table."""
        self._overwrite(rows, "dynamic")

    def rewrite(self, partitions: Collection[Any], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, truncating those that receive no rows."""
        with partitioned_write(self.spark, UNSORTED_WRITE_CONFIG):
            if existing_partitions := set(filter(self.has_partition, partitions)):
                written_partitions = F.collect_set(self.partitioning.value)
                _, metrics = measured(
                    self.replace_partitions, rows, filled=written_partitions
                )
                self.empty_partitions(existing_partitions - set(metrics["filled"]))
            else:
                self.replace_partitions(rows)

    def empty_partitions(self, partitions: Collection[Any]) -> None:
        """Truncate any number of ``partitions`` in a single job.

        Dynamic overwrite only replaces partitions that receive a file. A single null produces no
        CSV line, so each partition gets a zero-byte file, which Spark's readers skip.
        """
        name = self.partitioning.name
        sql_type = self.partitioning.sql_type
        if partition_rows := [
            {name: value} for value in partitions if self.has_partition(value)
        ]:
            placeholder_df = create_metadata_df(
                self.spark, partition_rows, {"nothing": "string", name: sql_type}
            )
            writer = placeholder_df.write.partitionBy(name).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").csv(self.path)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[Any]:
        """Rewrite the affected partitions as ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` must have one row per key. Returns the affected partitions.
        """
        updates_df, metrics = measured(
            checkpoint,
            self._typed(updates_df),
            touched=F.collect_set(self.partitioning.value),
        )
        affected_partitions = sorted(metrics["touched"])
        existing_partitions = list(
            filter(self.create().has_partition, affected_partitions)
        )
        merged_df = (
            merge_fn(self.read(existing_partitions), updates_df)
            if existing_partitions
            else updates_df
        )
        if affected_partitions:
            self._overwrite(
                merged_df,
                "dynamic",
                gather=len(affected_partitions) > MAX_FILES_PER_TASK,
            )
        return affected_partitions

    def upsert(
        self, updates_df: DataFrame, keep_greatest: str | None = None
    ) -> list[Any]:
        """Insert rows with new keys and update rows with existing keys.

        If the SQL expression ``keep_greatest`` is given, keep the row with the greater value.
        """

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if keep_greatest:
                return last_per_key(
                    existing_df.unionByName(updates_df), self.keys, keep_greatest
                )
            return null_safe_join(
                existing_df, updates_df, self.keys, "left_anti"
            ).unionByName(updates_df)

        return self.merge(updates_df, apply_updates)

    def add_up(
        self,
        totals_df: DataFrame,
        increment: int,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add the totals of a numbered increment to the stored totals, exactly once.

        ``aggregate_fn`` reduces each key to one row and keeps its maximum ``last_increment``.
        That column is used to detect replayed increments, so increments must arrive in order.
        """

        def merge_totals(existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
            applied_df = existing_df.filter(F.col(LAST_INCREMENT) >= increment)
            return aggregate_fn(
                existing_df.unionByName(
                    null_safe_join(totals_df, applied_df, self.keys, "left_anti")
                )
            )

        self.merge(totals_df.withColumn(LAST_INCREMENT, F.lit(increment)), merge_totals)

    def _data_columns(self) -> Columns:
        partition_column = self.partitioning and self.partitioning.name
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name != partition_column
        }

    def _stored_schema(self) -> str:
        partition_columns = (
            {self.partitioning.name: self.partitioning.sql_type}
            if self.partitioning
            else {}
        )
        return to_ddl({**self._data_columns(), **partition_columns})

    def _folder(self, partition: Any) -> str:
        return filesystem.join(self.path, f"{self.partitioning.name}={partition}")

    def _typed(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        )
        return rows.selectExpr(*casts)

    def _writer(self, rows: DataFrame, gather: bool = False) -> DataFrameWriter:
        rows = self._typed(rows)
        if self.partitioning is None:
            return rows.write
        partition_column = self.partitioning.name
        rows = rows.withColumn(partition_column, self.partitioning.value)
        if gather:
            # Sort explicitly: Spark adds no sort while another thread has UNSORTED_WRITE_CONFIG set.
            rows = rows.hint("rebalance", partition_column).sortWithinPartitions(
                partition_column
            )
        return rows.write.partitionBy(partition_column)

    def _overwrite(self, rows: DataFrame, mode: str, gather: bool = False) -> None:
        writer = self._writer(rows, gather).option("partitionOverwriteMode", mode)
        with partitioned_write(self.spark):
            writer.mode("overwrite").parquet(self.path)


class MergeOnReadTable(Table):
    """A table with one row per key, where each increment updates a few random keys (e.g. senders).

    An increment appends a partition with its updated rows and leaves all other files untouched.
    Reads return the latest row per key. The first increment of every ``INCREMENTS_PER_COMPACTION``
    compacts the table by writing all keys and truncating the earlier partitions.
    """

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the latest row per key from the active partitions or the given ``partitions``."""
        selected_partitions = self._live() if partitions is None else partitions
        df = super().read(selected_partitions)
        return (
            last_per_key(df, self.keys, LAST_INCREMENT)
            if len(selected_partitions) > 1
            else df
        )

    def commit(self, updates_df: DataFrame, increment: int) -> None:
        """Write an increment's updated rows, unless it or a later one is already committed."""
        active_increments = self.create()._live()
        if active_increments and active_increments[-1] >= increment:
            return
        df = self._typed(updates_df.withColumn(LAST_INCREMENT, F.lit(increment)))
        if superseded := [
            n
            for n in active_increments
            if _get_compaction_period(n) < _get_compaction_period(increment)
        ]:
            df = last_per_key(
                super().read(active_increments).unionByName(df),
                self.keys,
                LAST_INCREMENT,
            )
        increment_partitioning = replace(self.partitioning, derived_from=str(increment))
        replace(self, partitioning=increment_partitioning).replace_partitions(df)
        self.empty_partitions(superseded)

    def add_up(
        self,
        totals_df: DataFrame,
        increment: int,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`Table.add_up`, but re-aggregate only the keys in ``totals_df``."""
        df = self._typed(totals_df.withColumn(LAST_INCREMENT, F.lit(increment)))
        if self._live():
            df = checkpoint(df)
            df = aggregate_fn(
                semi_join_on_keys(df, self.read(), self.keys).unionByName(df)
            )
        self.commit(df, increment)

    def _live(self) -> list[int]:
        increments = self.partitions()
        return [
            n
            for n in increments
            if _get_compaction_period(n) == _get_compaction_period(increments[-1])
        ]


def _get_compaction_period(increment: int) -> int:
    return increment // INCREMENTS_PER_COMPACTION
