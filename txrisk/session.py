"""SparkSession creation and configuration tuned for this package's jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Share the codegen cache across all stages and sessions.
CODEGEN_CACHE_CONFIG = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# These settings only affect performance, memory and disk usage, never results.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_CACHE_CONFIG,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_open_writes = 0
_write_settings = ExitStack()
_writes_lock = threading.Lock()


def build_session(
    app_name: str = "txrisk",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def partitioned_write(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply config ``overrides`` for a partitioned write until all threads exit this context.

    Spark reads its write config at planning time and again at execution time. A write planned
    without a sort fails if another thread reverts that setting in between.
    """
    global _open_writes
    with _writes_lock:
        if overrides and any(
            spark.conf.get(key, None) != value for key, value in overrides.items()
        ):
            _write_settings.enter_context(settings(spark, overrides))
        _open_writes += 1
    try:
        yield
    finally:
        with _writes_lock:
            _open_writes -= 1
            if not _open_writes:
                _write_settings.close()


def create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a separate session for iterative jobs, leaving the caller's config unchanged.

    With adaptive query execution disabled, a checkpoint preserves its partitioning, which avoids
    a shuffle in the next iteration.
    """
    session = spark.newSession()
    config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_partitions),
        **CODEGEN_CACHE_CONFIG,
    }
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to another ``session`` on the same SparkContext without moving data."""
    view_name = f"txrisk_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
