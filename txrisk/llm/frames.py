"""Helpers shared by all corpus operators, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.skew import FIELD_BYTES, fits_broadcast
from txrisk.runtime import create_scratch_dir, scratch_scope, stage
from txrisk.session import settings

MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def save(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its shuffle files.

    Adaptive query execution optimises a skewed join only if both sides come directly from a
    shuffle, so aggregates are materialised before being joined on a potentially skewed key.
    """
    with settings(df.sparkSession, MATERIALIZE_CONF):
        return stage(df, output_dir)


def saved(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialise its result and delete its intermediate tables."""

    @wraps(func)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        output_dir = create_scratch_dir(df.sparkSession, "stage")
        with scratch_scope():
            return save(func(df, *args), output_dir)

    return wrapper


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` per key.

    The key column is checked for duplicates first, so a table with unique keys is not shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    sort_key = F.struct(order_col, F.to_json(F.struct("*")))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, text_type: str = "binary") -> DataFrame:
    """Return one ``doc_id`` and non-null ``text`` per document, as UTF-8 bytes or ``"string"``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"), text.cast(text_type).alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", "text")


def _can_broadcast(ids: DataFrame) -> bool:
    return fits_broadcast(
        ids.sparkSession, ids.count() * len(ids.columns) * FIELD_BYTES
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``df`` with materialised ``ids``, broadcasting them if they fit."""
    return df.join(F.broadcast(ids) if _can_broadcast(ids) else ids, ids.columns, how)


def join_annotations(
    df: DataFrame, annotations: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left-join or inner-join a wide ``df`` with ``annotations`` that have at most one row per key.

    If the annotation keys are small enough to broadcast, unmatched rows skip the shuffle.
    """
    annotations = save(annotations)
    if not _can_broadcast(annotations.select(key)):
        return df.join(annotations, key, how)
    keys = F.broadcast(annotations.select(key))
    matched = df.join(keys, key, "left_semi").join(annotations, key)
    if how == "inner":
        return matched
    return matched.unionByName(
        df.join(keys, key, "left_anti"), allowMissingColumns=True
    )


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    deduped = deduplicate_by_key(docs, "doc_id", "text")
    return filter_by_ids(deduped, save(excluded.select("doc_id")), "left_anti").select(
        _quote_column_names(docs)
    )


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id``, ``text`` and ``other`` struct of non-text columns per document.

    Nesting prevents name collisions with an operator's intermediate columns.
    """
    deduped = deduplicate_by_key(docs, "doc_id", "text")
    return deduped.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(_quote_column_names(deduped.drop("text"))).alias("other"),
    )


def unnest_extra_columns(df: DataFrame, original: DataFrame) -> DataFrame:
    """Undo :func:`nest_extra_columns` after editing the text. Recompute ``n_chars`` if present."""
    unnested = df.select("other.*", "text")
    if "n_chars" in original.columns:
        unnested = unnested.withColumn("n_chars", F.length("text").cast("long"))
    return unnested.select(_quote_column_names(original))
