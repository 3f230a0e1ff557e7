"""Ingestion queries over source files, bronze tables and the audit log."""

from __future__ import annotations

import heapq
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import runs
from txrisk.operators.lines import ACCOUNTS, TRANSACTIONS, inspect_files, parse_lines
from txrisk.operators.skew import Lookup
from txrisk.plans import audit, ingest, load_reports, maintenance
from txrisk.runtime import checkpoint, run_concurrently
from txrisk.sources import landing, replay
from txrisk.sources.extracts import read_extract
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse


def restore_files(warehouse: Warehouse, data_dir: str, extract_name: str) -> str:
    """Restore a feed's archived lines as CSV files and return the landing directory."""
    landing_dir = warehouse.folder("landing", extract_name)
    landing.write_deliveries(
        read_extract(warehouse.spark, data_dir, extract_name), landing_dir
    )
    return landing_dir


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfer files into bronze and return the typed rows with source file names."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_transactions(
        warehouse, restore_files(warehouse, data_dir, "transaction_csv")
    )
    loaded_df = load_reports.with_file_name(
        warehouse, warehouse.raw_transactions.read()
    )
    return loaded_df.select("file_name", *schemas.TRANSFER_FIELDS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account files into bronze and return the rows with source file names."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_accounts(warehouse, restore_files(warehouse, data_dir, "account_csv"))
    loaded_df = load_reports.with_file_name(warehouse, warehouse.raw_accounts.read())
    return loaded_df.select("file_name", *schemas.ACCOUNT_FIELDS)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header, reporting repairs and missing columns."""
    transaction_files_df, account_files_df = run_concurrently(
        spark,
        lambda: inspect_files(
            read_extract(spark, data_dir, "transaction_csv"), TRANSACTIONS
        ),
        lambda: inspect_files(read_extract(spark, data_dir, "account_csv"), ACCOUNTS),
    )
    columns = ["feed", "file_name", "header_repaired", "missing_columns", "accepted"]
    return transaction_files_df.select(*columns).unionByName(
        account_files_df.select(*columns)
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid transfer lines and return them with their failure reasons."""
    lines_df = read_extract(spark, data_dir, "transaction_csv")
    file_lookup = Lookup.computed(inspect_files(lines_df, TRANSACTIONS), ["file_name"])
    invalid_df = parse_lines(lines_df, file_lookup, TRANSACTIONS).filter(
        "reason IS NOT NULL"
    )
    quarantine = Warehouse.temporary(spark).transaction_quarantine
    quarantine.replace(quarantine.padded(invalid_df))
    return quarantine.read().select("file_name", "line_text", "reason")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfer files and reconcile stored, quarantined and rejected counts per file."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = restore_files(warehouse, data_dir, "transaction_csv")
    files_df, _ = run_concurrently(
        spark,
        lambda: inspect_files(
            read_extract(spark, data_dir, "transaction_csv"), TRANSACTIONS
        ),
        lambda: ingest.load_transactions(warehouse, landing_dir),
    )
    return load_reports.reconcile_transactions(warehouse, files_df)


def bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze transfer batches with their row counts and load times."""
    return runs.list_stored_batches(read_extract(spark, data_dir, "raw_transactions"))


def purge_partial_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge failed and unfinished batches from a copy of bronze and report on every batch."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw_transactions.replace(
        read_extract(spark, data_dir, "raw_transactions")
    )
    return maintenance.purge_partial_batches(
        warehouse, read_extract(spark, data_dir, "run_events")
    )


def purge_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfer files, purge and reload the largest batch, and count rows at each stage."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = restore_files(warehouse, data_dir, "transaction_csv")
    load_runs = ingest.load_transactions(warehouse, landing_dir)
    successful_runs = (run for run in load_runs if run.run_status == runs.SUCCESS)
    runs_to_purge = heapq.nlargest(
        1, successful_runs, key=lambda run: run.rows_processed - run.rows_failed
    )
    outcomes_df = load_reports.summarize_transaction_outcomes(warehouse)
    before_df = checkpoint(
        outcomes_df.selectExpr("file_name", "stored_rows AS rows_before")
    )
    batch_counts_df, _ = maintenance.purge_and_reload(
        warehouse, [run.batch_id for run in runs_to_purge], landing_dir
    )
    batch_files_df = load_reports.with_file_name(warehouse, batch_counts_df, "batch_id")
    after_purge_df = batch_files_df.groupBy("file_name").agg(
        F.sum("rows_after").alias("rows_after")
    )
    after_reload_df = load_reports.summarize_transaction_outcomes(warehouse)
    return (
        after_reload_df.join(before_df, "file_name")
        .join(after_purge_df, "file_name", "left")
        .select(
            "file_name",
            F.col("file_name")
            .isin([run.file_name for run in runs_to_purge])
            .alias("purged"),
            "rows_before",
            F.zeroifnull("rows_after").alias("rows_after_purge"),
            F.col("stored_rows").alias("rows_after_reload"),
            "total_amount_received",
            "successful_runs",
        )
    )


def recreate_accounts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, recreate and reload a copy of the bronze accounts, collecting stats at each stage."""
    warehouse = Warehouse.temporary(spark)
    accounts_table = warehouse.raw_accounts
    accounts_table.replace(read_extract(spark, data_dir, "raw_accounts"))
    stage_stats = [_collect_account_stats(accounts_table, "before")]
    maintenance.recreate_accounts(warehouse)
    stage_stats.append(_collect_account_stats(accounts_table, "recreated"))
    ingest.load_accounts(warehouse, restore_files(warehouse, data_dir, "account_csv"))
    stage_stats.append(_collect_account_stats(accounts_table, "reloaded"))
    return reduce(DataFrame.unionByName, stage_stats)


def _collect_account_stats(accounts_table: Table, stage: str) -> DataFrame:
    accounts_df = accounts_table.read()
    stats_df = accounts_df.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.count_distinct("account_number").alias("distinct_accounts"),
        F.lit(",".join(accounts_df.columns)).alias("column_names"),
    )
    return checkpoint(stats_df)


def batch_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bronze batch's row count against the count recorded in the audit log."""
    table_names = ["raw_transactions", "raw_accounts"]
    bronze_dfs = {name: read_extract(spark, data_dir, name) for name in table_names}
    return runs.reconcile_batches(
        bronze_dfs, read_extract(spark, data_dir, "run_events")
    )


def upsert_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the audit table from the change log in two increments: one current row per run."""
    warehouse = Warehouse.temporary(spark)
    for events_df in replay.by_id_range(
        read_extract(spark, data_dir, "run_events"), "event_id", 2
    ):
        audit.merge_run_events(warehouse, events_df)
    return warehouse.run_audit.read().drop("event_id")


def summarize_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts by status, row totals and maximum duration per job and day."""
    return runs.summarize_daily_health(read_extract(spark, data_dir, "run_events"))
