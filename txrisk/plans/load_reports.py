"""Per-file load status and row count reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import money_sum
from txrisk.operators.runs import FAILED, SUCCESS, get_current_runs
from txrisk.operators.skew import Lookup
from txrisk.plans.ingest import FeedLoader
from txrisk.sources.warehouse import Warehouse


def with_file_name(
    warehouse: Warehouse, bronze_df: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Add the source file name from the audit log, joining on ``batch_id``."""
    batch_files_df = (
        warehouse.run_events.create().read().select("batch_id", "file_name").dropna()
    )
    return Lookup.computed(batch_files_df.distinct(), ["batch_id"]).attach(
        bronze_df, id_col
    )


def _summarize_batches(
    warehouse: Warehouse, loader: FeedLoader, *bronze_aggs: Column
) -> DataFrame:
    """Return the loader's runs with bronze and quarantine row counts, plus ``bronze_aggs``."""
    runs_df = get_current_runs(warehouse.run_events.create().read([loader.job_name]))
    stored_df = (
        loader.bronze.read()
        .groupBy("batch_id")
        .agg(F.count("*").alias("stored"), *bronze_aggs)
    )
    quarantined_df = (
        loader.quarantine.read()
        .groupBy("batch_id")
        .agg(F.count("*").alias("quarantined"))
    )
    return runs_df.join(stored_df, "batch_id", "left").join(
        quarantined_df, "batch_id", "left"
    )


def _outcome_aggregates() -> list[Column]:
    return [
        F.max_by("run_status", "run_id").alias("final_status"),
        F.count_if(F.col("run_status") == SUCCESS).alias("successful_runs"),
        F.zeroifnull(F.sum("stored")).alias("stored_rows"),
        F.zeroifnull(F.sum("quarantined")).alias("quarantined_rows"),
    ]


def summarize_delivery_outcomes(warehouse: Warehouse, loader: FeedLoader) -> DataFrame:
    """Return the latest run status and row counts for each attempted file path and version."""
    delivery_keys = ["file_name", "file_path", "file_version"]
    return (
        _summarize_batches(warehouse, loader)
        .groupBy(*delivery_keys)
        .agg(*_outcome_aggregates())
    )


def reconcile_transactions(warehouse: Warehouse, file_info_df: DataFrame) -> DataFrame:
    """Reconcile the source row counts in ``file_info_df`` with bronze and quarantine.

    A file counts as rejected if its latest run failed.
    """
    batches_df = _summarize_batches(warehouse, FeedLoader.for_transactions(warehouse))
    outcomes_df = batches_df.groupBy("file_name").agg(*_outcome_aggregates())
    return file_info_df.join(outcomes_df, "file_name", "left").selectExpr(
        "file_name",
        "source_rows",
        "zeroifnull(stored_rows) AS stored_rows",
        "zeroifnull(quarantined_rows) AS quarantined_rows",
        f"if(final_status = '{FAILED}', source_rows, 0) AS rejected_rows",
        "zeroifnull(stored_rows) = source_rows AS counts_match",
    )


def summarize_transaction_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest run status and bronze totals for each transaction file name."""
    total_amount = money_sum("amount_received").alias("total")
    by_file = _summarize_batches(
        warehouse, FeedLoader.for_transactions(warehouse), total_amount
    ).groupBy("file_name")
    outcomes_df = by_file.agg(
        *_outcome_aggregates(), money_sum("total").alias("total_amount_received")
    )
    return outcomes_df.drop("quarantined_rows")
