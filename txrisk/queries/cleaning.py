"""Bronze-to-silver jobs and reports on both layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import cleaning, pages, profiles, register
from txrisk.operators.skew import Lookup
from txrisk.plans import maintenance, silver
from txrisk.runtime import run_concurrently, stage
from txrisk.schemas import CLEANED_FIELDS
from txrisk.sources import replay
from txrisk.sources.extracts import read_extract
from txrisk.sources.warehouse import BASE_LOAD, Warehouse


def read_bronze_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookup]:
    """Read the bronze transactions and exchange rate lookup used by the cleaning operators."""
    rate_lookup = cleaning.build_rate_lookup(
        read_extract(spark, data_dir, "exchange_rates")
    )
    return read_extract(spark, data_dir, "raw_transactions"), rate_lookup


def read_register_and_transfers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the bronze accounts and silver transfers used by the register operators."""
    transfers_df = read_extract(spark, data_dir, "processed_transactions")
    return read_extract(spark, data_dir, "raw_accounts"), transfers_df


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze: deduplicate, validate, convert to USD and assign IDs by time."""
    warehouse = Warehouse.temporary(spark)
    bronze_df = read_extract(spark, data_dir, "raw_transactions")
    silver.build_silver(
        warehouse, bronze_df, read_extract(spark, data_dir, "exchange_rates")
    )
    return warehouse.silver.read().select("transaction_id", *CLEANED_FIELDS)


def merge_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge whole bronze batches into a copy of silver in two increments; return the new rows."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_extract(spark, data_dir, "exchange_rates")
    silver.adopt_history(
        warehouse, read_extract(spark, data_dir, "processed_transactions")
    )
    for increment_df in replay.by_hash(
        read_extract(spark, data_dir, "raw_transactions"), "batch_id", 2
    ):
        warehouse.raw_transactions.append(increment_df)
        silver.merge_new_batches(warehouse, rates_df)
    inserted_df = warehouse.silver.read().filter(f"load_no > {BASE_LOAD}")
    return inserted_df.select("raw_id", "transaction_id", *CLEANED_FIELDS)


def propagate_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge partial batches, propagate the deletes to silver and return a row-level diff."""
    warehouse = Warehouse.temporary(spark)
    rates_df = read_extract(spark, data_dir, "exchange_rates")
    bronze_df = read_extract(spark, data_dir, "raw_transactions")
    run_concurrently(
        spark,
        lambda: warehouse.raw_transactions.replace(bronze_df),
        lambda: silver.build_silver(warehouse, bronze_df, rates_df),
    )
    before_df = stage(warehouse.silver.read())
    maintenance.purge_partial_batches(
        warehouse, read_extract(spark, data_dir, "run_events")
    )
    silver.propagate_purge(warehouse, rates_df)
    joined_df = before_df.alias("old").join(
        warehouse.silver.read().alias("new"), "raw_id", "full"
    )
    is_removed = "new.transaction_id IS NULL"
    is_restored = "old.transaction_id IS NULL"
    return joined_df.selectExpr(
        "raw_id",
        f"if({is_removed}, 'removed', if({is_restored}, 'restored', 'kept')) AS change_kind",
        "old.transaction_id AS old_transaction_id",
        "new.transaction_id AS transaction_id",
        *(
            f"if({is_removed}, old.{name}, new.{name}) AS {name}"
            for name in CLEANED_FIELDS
        ),
    )


def silver_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all of silver by ascending ID, 500,000 rows per page, adding each row's position."""
    transfers_df = read_extract(spark, data_dir, "processed_transactions")
    return pages.paginate(transfers_df, "transaction_id")


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transfers in bronze and flag groups with conflicting values."""
    return cleaning.find_duplicate_groups(
        read_extract(spark, data_dir, "raw_transactions")
    )


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning step, per bronze batch."""
    return cleaning.count_rows_by_cleaning_step(*read_bronze_and_rates(spark, data_dir))


def unknown_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent currencies that have no exchange rate."""
    return cleaning.find_unknown_currencies(
        cleaning.deduplicate_and_convert(*read_bronze_and_rates(spark, data_dir))
    )


def usd_volume_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit USD conversion per currency: rate, volumes and count of amounts rounded to zero."""
    return cleaning.aggregate_volume_by_currency(
        *read_bronze_and_rates(spark, data_dir)
    )


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders by USD volume, computed directly from bronze."""
    return profiles.top_senders(
        cleaning.clean_transfers(*read_bronze_and_rates(spark, data_dir))
    )


def silver_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver before building features: row count, labels, dates, nulls and duplicates."""
    return cleaning.summarize_silver_quality(
        read_extract(spark, data_dir, "processed_transactions")
    )


def build_processed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver accounts table with each account's latest record and outgoing totals."""
    warehouse = Warehouse.temporary(spark)
    silver.build_accounts(warehouse, *read_register_and_transfers(spark, data_dir))
    return warehouse.accounts.read().drop("processed_timestamp")


def unregistered_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear in transfers but are missing from the account register."""
    return register.find_unregistered_accounts(
        *read_register_and_transfers(spark, data_dir)
    )


def bank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total volume and labelled laundering volume for each pair of banks."""
    return register.aggregate_bank_flows(*read_register_and_transfers(spark, data_dir))
