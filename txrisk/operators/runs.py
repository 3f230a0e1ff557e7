"""Derive per-run, per-batch and daily status from the job run event log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.keyed import last_per_key

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Terminal events take precedence, so a late-arriving start event never reopens a run.
EVENT_ORDER = f"struct(run_status IN ('{SUCCESS}', '{FAILED}'), event_id)"


def get_current_runs(events_df: DataFrame) -> DataFrame:
    """Return the current state of each run, with its duration in whole seconds if finished."""
    # Unlike timestampdiff, subtraction does not depend on the session time zone.
    duration = F.expr("(finished_at - started_at) div INTERVAL 1 SECOND")
    return last_per_key(events_df, ["run_id"], EVENT_ORDER).withColumn(
        "duration_seconds", duration
    )


def summarize_daily_health(events_df: DataFrame) -> DataFrame:
    """Summarize run outcomes, row counts and maximum duration per job and day."""
    runs_df = get_current_runs(events_df)
    return runs_df.groupBy("job_name", F.expr("date(started_at) AS run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("run_status") == SUCCESS).alias("successful_runs"),
        F.count_if(F.col("run_status") == FAILED).alias("failed_runs"),
        F.count_if(~F.col("run_status").isin(SUCCESS, FAILED)).alias("unfinished_runs"),
        F.zeroifnull(F.sum("rows_processed")).alias("rows_processed"),
        F.zeroifnull(F.sum("rows_failed")).alias("rows_failed"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )


def list_stored_batches(bronze_df: DataFrame) -> DataFrame:
    """Return the row count and load time of each batch in a bronze table."""
    return bronze_df.groupBy("batch_id").agg(
        F.count("*").alias("stored_rows"),
        F.min("ingestion_timestamp").alias("loaded_at"),
    )


def find_partial_batches(events_df: DataFrame) -> DataFrame:
    """Return each logged ``batch_id`` that has no success event."""
    outcomes_df = events_df.groupBy("batch_id").agg(
        F.expr(f"any(run_status = '{SUCCESS}') AS succeeded")
    )
    return outcomes_df.filter("batch_id IS NOT NULL AND NOT succeeded").select(
        "batch_id"
    )


def reconcile_batches(
    bronze_tables: Mapping[str, DataFrame], events_df: DataFrame
) -> DataFrame:
    """Compare each bronze batch's stored row count with the count reported by its run."""
    batch_dfs = [
        list_stored_batches(df).withColumn("table_name", F.lit(name))
        for name, df in bronze_tables.items()
    ]
    batch_status_df = last_per_key(
        events_df.filter("batch_id IS NOT NULL"), ["batch_id"], EVENT_ORDER
    )
    expected_rows_sql = "rows_processed - coalesce(rows_failed, 0)"
    return (
        reduce(DataFrame.unionByName, batch_dfs)
        .join(batch_status_df, "batch_id", "left")
        .selectExpr(
            "table_name",
            "batch_id",
            "stored_rows",
            "loaded_at",
            "coalesce(run_status, 'UNLOGGED') AS run_status",
            f"{expected_rows_sql} AS claimed_rows",
            f"(run_status = '{SUCCESS}' AND {expected_rows_sql} = stored_rows) IS TRUE AS is_complete",
        )
    )
