"""Helpers for persisting intermediate results reliably and running Spark jobs concurrently."""

from __future__ import annotations

import contextvars
import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.errors import InvalidInputError
from txrisk.schemas import Columns, to_ddl
from txrisk.sources import filesystem
from txrisk.sources.filesystem import TemporaryDir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000
MIN_TASKS = 4

_cleanup_stack: contextvars.ContextVar[ExitStack | None] = contextvars.ContextVar(
    "scope", default=None
)
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_distribution_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data shared by all executors.

    This is the session's ``spark.checkpoint.dir``. Only a local session may leave it unset, in
    which case a temporary directory is created and deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share."
            )
        shared_dir = TemporaryDir(spark, tempfile.gettempdir(), "txrisk").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers once, unless it was imported from an archive."""
    package_dir = Path(__file__).parent
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        temp_dir = TemporaryDir(spark, get_shared_dir(spark), "code")
        zip_path = filesystem.join(temp_dir.path, f"txrisk-{uuid.uuid4().hex}.zip")
        filesystem.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
        _contexts_with_library.add(spark.sparkContext)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the shared directory and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    temp_dir = TemporaryDir(spark, get_shared_dir(spark), label)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories and checkpoints of a block or decorated job on exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also enables
    column pruning and filter pushdown downstream, which suits wide rows. Pass a new scratch
    directory as ``folder`` if the table must outlive the current scope.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_dir(spark, "stage")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Cheaper than :func:`stage` for narrow results always read in full."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(_release_checkpoint, checkpointed_df)
    return checkpointed_df


def _release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete a checkpoint's files, which Spark only does automatically if configured to."""
    rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    if (cleaner := rdd.context().cleaner()).isDefined():
        cleaner.get().doCleanCheckpoint(rdd.id())


def measured(
    save_fn: Callable[[DataFrame], Any], df: DataFrame, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Call ``save_fn`` on ``df`` and observe the aggregate ``metrics`` in the same pass.

    Sums are exact as long as ``save_fn`` does not shuffle: Spark counts each task in a job's final
    stage only once, even if it is retried.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return save_fn(df.observe(observation, *metric_cols)), observation.get


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``df`` and its row count."""
    checkpointed_df, metrics = measured(checkpoint, df, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block. Partitions are recomputed on executor loss."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for an iterative job that repeatedly scans ``num_rows`` rows."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS
    )
    return max(MIN_TASKS, useful_parallelism, math.ceil(num_rows / MAX_TASK_ROWS))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], columns: Columns
) -> DataFrame:
    """Create a DataFrame from metadata rows, filling missing fields with null."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
