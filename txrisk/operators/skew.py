"""Hot key detection and skew-aware joins.

Sampling only affects partitioning. Every row is processed, and results never depend on the sample.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from txrisk.operators.keyed import null_safe_join
from txrisk.runtime import checkpoint, measured, create_metadata_df
from txrisk.schemas import Columns

BROADCAST_BYTES_SETTING = "spark.txrisk.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MIN_SLICE_ROWS_SETTING = "spark.txrisk.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 64
FIELD_BYTES = 16
ELEMENT_BYTES = 8
SALT_COLUMN = "_salt"


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which splitting a key costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is below the broadcast threshold."""
    return size_bytes < int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def compute_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Compute the per-task row limit for one key: a small fraction of a shuffle partition.

    The limit yields at most ``MAX_SLICES`` slices per table, which bounds the hot key metadata
    that is collected or broadcast.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = total_rows / min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)
    return max(1, math.ceil(target_rows), min_slice_rows(spark))


def sample_for_slicing(df: DataFrame, rows_per_slice: int) -> tuple[DataFrame, int]:
    """Return a bounded-size sample of ``df`` and the number of sampled rows per slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the key columns. Colliding keys are simply split the same way."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether a row's :func:`key_hash` is in ``hashes``. The result is never null."""
    return F.expr(f"{key_hash(keys)} IN ({', '.join(f'{value}L' for value in hashes)})")


@dataclass(frozen=True)
class Salting:
    """Per-key salt counts for a skewed join. A no-op when there are no hot keys."""

    keys: Sequence[str]
    counts: Column | None = None

    @classmethod
    def of(
        cls, fact_df: DataFrame, keys: Sequence[str], total_rows: int | None = None
    ) -> Salting:
        """Detect hot keys, those with at least one slice of rows, from a sample.

        Their salt counts are rounded up to powers of two and sum to at most about twice
        ``MAX_SLICES``.
        """
        total_rows = fact_df.count() if total_rows is None else total_rows
        if total_rows <= (
            rows_per_slice := compute_rows_per_slice(fact_df.sparkSession, total_rows)
        ):
            return cls(keys)
        sample_df, samples_per_slice = sample_for_slicing(
            fact_df.selectExpr(f"{key_hash(keys)} AS key"), rows_per_slice
        )
        hashes_by_salt_count = defaultdict(list)
        for key, row_count in (
            sample_df.groupBy("key")
            .count()
            .filter(f"count >= {samples_per_slice}")
            .collect()
        ):
            hashes_by_salt_count[
                1 << (row_count // samples_per_slice).bit_length()
            ].append(key)
        count_exprs = [
            F.when(key_hash_in(keys, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ]
        return cls(keys, F.coalesce(*count_exprs, F.lit(1)) if count_exprs else None)

    @property
    def join_keys(self) -> list[str]:
        """Join keys for the outputs of :meth:`spread` and :meth:`repeat`."""
        return [*self.keys] if self.counts is None else [*self.keys, SALT_COLUMN]

    def spread(self, fact_df: DataFrame, row_id_col: str) -> DataFrame:
        """Assign each fact row a deterministic salt that is stable across task retries."""
        if self.counts is None:
            return fact_df
        return fact_df.withColumn(SALT_COLUMN, F.pmod(F.hash(row_id_col), self.counts))

    def repeat(self, dim_df: DataFrame) -> DataFrame:
        """Replicate each dimension row once per salt value of its key."""
        if self.counts is None:
            return dim_df
        return dim_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.counts - 1))
        )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of scalar and numeric array columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    size_exprs = [f"coalesce(octet_length(`{name}`), 0)" for name in string_cols]
    size_exprs += [
        f"{ELEMENT_BYTES}L * coalesce(array_size(`{name}`), 0)" for name in array_cols
    ]
    row_bytes_sql = " + ".join([f"{FIELD_BYTES * len(df.columns)}L", *size_exprs])
    return F.expr(f"coalesce(sum({row_bytes_sql}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A lookup table for skew-aware joins, with one row per key and its ``size`` in bytes."""

    rows: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup from a table that is cheap to re-read, scanning it to get its size."""
        return cls(df, keys, df.agg(total_bytes(df)).first()[0])

    @classmethod
    def computed(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup by checkpointing ``df`` and estimating its size in the same pass."""
        checkpointed_df, metrics = measured(checkpoint, df, size=total_bytes(df))
        return cls(checkpointed_df, keys, metrics["size"])

    @classmethod
    def of_rows(
        cls,
        spark: SparkSession,
        rows: Sequence[Mapping[str, Any]],
        schema: Columns,
        keys: Sequence[str],
    ) -> Lookup:
        """Build a lookup from metadata rows, estimating its size without a Spark job."""
        size_bytes = sum(
            FIELD_BYTES + len(str(value).encode())
            for row in rows
            for value in row.values()
        )
        return cls(create_metadata_df(spark, rows, schema), keys, size_bytes)

    @classmethod
    def matching(
        cls, dim_df: DataFrame, fact_df: DataFrame, keys: Sequence[str]
    ) -> Lookup:
        """Build a lookup from the rows of a large ``dim_df`` whose keys occur in ``fact_df``."""
        return cls.computed(semi_join_on_keys(fact_df, dim_df, keys), keys)

    def widened(self, other: Lookup) -> Lookup:
        """Add the columns of a lookup with no extra keys, so the fact table is joined only once."""
        joined_df = null_safe_join(self.rows, other.join_side(), self.keys)
        return Lookup(joined_df, self.keys, self.size + other.size)

    def join_side(self) -> DataFrame:
        """Return the rows for a join without hot keys, with a broadcast hint if small enough."""
        return F.broadcast(self.rows) if self._fits_broadcast() else self.rows

    def attach(
        self,
        fact_df: DataFrame,
        row_id_col: str,
        how: str = "left",
        basis: DataFrame | None = None,
    ) -> DataFrame:
        """Join this lookup to ``fact_df``; ``how`` must not preserve unmatched lookup rows.

        A small lookup is broadcast. Otherwise, fact rows with hot keys are salted by
        ``row_id_col``, and only those keys' lookup rows are replicated. ``basis`` is a cheaper
        DataFrame with the same keys as ``fact_df``, used for hot key detection.
        """
        if self._fits_broadcast():
            return null_safe_join(fact_df, F.broadcast(self.rows), self.keys, how)
        salting = Salting.of(fact_df if basis is None else basis, self.keys)
        salted_df = salting.spread(fact_df, row_id_col)
        replicated_df = salting.repeat(self.rows)
        spark = fact_df.sparkSession
        if fits_broadcast(
            spark, self.size // int(spark.conf.get("spark.sql.shuffle.partitions"))
        ):
            # Each lookup partition fits in memory, so use a hash join to avoid sorting fact rows.
            replicated_df = replicated_df.hint("shuffle_hash")
        return null_safe_join(salted_df, replicated_df, salting.join_keys, how).drop(
            SALT_COLUMN
        )

    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.size)


def semi_join_on_keys(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``dim_df`` to keys in ``fact_df``, broadcasting small key sets to avoid a shuffle."""
    key_lookup = Lookup.computed(fact_df.select(*keys).distinct(), keys)
    return null_safe_join(dim_df, key_lookup.join_side(), keys, "left_semi")
