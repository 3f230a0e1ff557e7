"""Running Python on Arrow batches of bounded size inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.runtime import distribute_library

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def _split_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def map_partitions(
    frame: DataFrame, work: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Call ``work`` on each partition; it yields lists of columns in the order of ``schema``.

    The batches that it gets are never empty, and hold ``BATCH_BYTES`` at most or a single row.
    """
    distribute_library(frame.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in work(part for batch in batches for part in _split_batch(batch)):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = work.__name__
    return frame.mapInArrow(run, schema)


def map_batches(
    frame: DataFrame, work: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, for ``work`` that turns one batch into one list of columns."""

    def each(batches: Batches) -> Iterable[Sequence]:
        return map(work, batches)

    each.__name__ = work.__name__
    return map_partitions(frame, each, schema)


def rows_to_columns(rows: Iterable[Sequence]) -> list[Sequence]:
    """Turn rows into the list of columns that the mapping functions return."""
    return list(zip(*rows))
