"""Exact order statistics without sorting or shuffling the input rows.

A histogram identifies the bucket containing a requested position; that bucket is then subdivided
until it contains a single distinct value. Each pass scans one column and collects a few thousand
counts per requested position. This typically takes two or three passes, and at most six.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 4096
# Logarithmic buckets need no precomputed min/max; about 5,600 of them cover all 64-bit integers.
INITIAL_BUCKET_EXPR = "sign(value) * floor(64 * log1p(abs(double(value))))"

Position = tuple[Hashable, int]


class Bucket(NamedTuple):
    """A histogram bucket's minimum value, maximum value and row count."""

    low: int
    high: int
    rows: int


def _find_bucket(buckets: Sequence[Bucket], position: int) -> tuple[Bucket, int]:
    """Return the bucket containing ``position`` and the offset within that bucket."""
    for bucket in buckets:
        if position < bucket.rows:
            return bucket, position
        position -= bucket.rows
    raise IndexError("position beyond the last row")


class OrderStatistics:
    """Exact order statistics of an integer ``value`` for a few groups, such as class labels."""

    def __init__(self, df: DataFrame, value: Column, group_col: str | None = None):
        self._values = df.select(
            (F.col(group_col) if group_col else F.lit(None)).alias("group"),
            value.cast("long").alias("value"),
        )
        self._buckets = self._histograms(
            self._values, F.col("group"), F.expr(INITIAL_BUCKET_EXPR)
        )

    @property
    def sizes(self) -> dict[Hashable, int]:
        """Row count per group. Without a group column, the only key is ``None``."""
        return {
            group: sum(bucket.rows for bucket in buckets)
            for group, buckets in self._buckets.items()
        }

    def values_at(self, positions: Iterable[Position]) -> dict[Position, int]:
        """Return the value at each (group, zero-based sorted position) pair."""
        matches = {
            (group, idx): _find_bucket(self._buckets[group], idx)
            for group, idx in positions
        }
        while unresolved := {
            (group, bucket)
            for (group, _), (bucket, _) in matches.items()
            if bucket.low < bucket.high
        }:
            sub_buckets = self._divide(list(unresolved))
            for (group, idx), (bucket, offset) in matches.items():
                if (group, bucket) in sub_buckets:
                    matches[group, idx] = _find_bucket(
                        sub_buckets[group, bucket], offset
                    )
        return {position: bucket.low for position, (bucket, _) in matches.items()}

    def _divide(
        self, ranges: Sequence[tuple[Hashable, Bucket]]
    ) -> dict[tuple, list[Bucket]]:
        value = F.col("value")
        bucket_exprs = []
        for idx, (group, bucket) in enumerate(ranges):
            shift = ((bucket.high - bucket.low) // NUM_BUCKETS).bit_length()
            in_range = F.col("group").eqNullSafe(group) & value.between(
                bucket.low, bucket.high
            )
            sub_bucket = F.shiftright(value - bucket.low, shift).alias("part")
            bucket_exprs.append(
                F.when(in_range, F.struct(F.lit(idx).alias("range"), sub_bucket))
            )
        bounds = min(bucket.low for _, bucket in ranges), max(
            bucket.high for _, bucket in ranges
        )
        bucketed_df = self._values.filter(value.between(*bounds)).withColumn(
            "place", F.coalesce(*bucket_exprs)
        )
        sub_buckets = self._histograms(
            bucketed_df, F.col("place.range"), F.col("place.part")
        )
        return {range_key: sub_buckets[idx] for idx, range_key in enumerate(ranges)}

    @staticmethod
    def _histograms(
        df: DataFrame, key_expr: Column, bucket_expr: Column
    ) -> dict[Hashable, list]:
        bucket_stats_df = df.groupBy(
            key_expr.alias("owner"), bucket_expr.alias("bucket")
        ).agg(F.min("value"), F.max("value"), F.count("*"))
        histograms = defaultdict(list)
        for key, _, *stats in bucket_stats_df.collect():
            histograms[key].append(Bucket(*stats))
        return {key: sorted(buckets) for key, buckets in histograms.items()}


def compute_amount_quantile(
    df: DataFrame, column: str, quantile: Decimal
) -> Decimal | None:
    """Compute an exact amount quantile, interpolating linearly at ``quantile * (n - 1)``."""
    cents_stats = OrderStatistics(df, F.col(column) * 100)
    if not cents_stats.sizes:
        return None
    position = quantile * (cents_stats.sizes[None] - 1)
    neighbours = (None, math.floor(position)), (None, math.ceil(position))
    values = cents_stats.values_at(neighbours)
    lower, upper = (values[neighbour] for neighbour in neighbours)
    return (lower + position % 1 * (upper - lower)) / 100
