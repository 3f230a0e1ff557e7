"""Joins and per-key aggregations that treat null as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_N_SALT_BUCKETS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prune_to_id_range(df: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Filter a stored ``table`` to the range of ``id_col`` in ``df``, ahead of joining the two.

    Recent rows reference recent sequential IDs, so Parquet statistics skip most of a large table.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    return table.filter(F.col(id_col).between(min_id, max_id))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the minimum value of the SQL expression ``order_by`` for each key.

    Tied rows must be exact duplicates. Partial aggregation reduces a skewed key to one row per
    task before the shuffle.
    """
    return _pick_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the maximum ``order_by`` for each key. See :func:`first_per_key`."""
    return _pick_per_key(df, keys, "max_by", order_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [
        F.expr(f"{agg_func}({name}, {order_by}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*df.columns)


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a leading 1-based ``rank_col``."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
    id_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, with a 1-based ``rank_col``.

    To handle skew, each key is salted and limited per salt bucket first, so the final window
    processes at most ``TOP_N_SALT_BUCKETS * limit`` rows per key.
    """
    salt = F.pmod(F.xxhash64(id_col), F.lit(TOP_N_SALT_BUCKETS))
    for partition_cols in ([key, salt], [key]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
    return df
