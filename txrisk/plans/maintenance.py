"""Maintenance jobs for the bronze tables. Run them only while no load is active."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.keyed import null_safe_join
from txrisk.operators.runs import find_partial_batches, list_stored_batches
from txrisk.plans.audit import Run, audited
from txrisk.plans.ingest import FILES_PER_PASS, PURGE_JOB, FeedLoader
from txrisk.runtime import checkpoint, create_metadata_df
from txrisk.sources import landing
from txrisk.sources.filesystem import safe_name
from txrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_JOB = "load_transactions"


def purge_partial_batches(
    warehouse: Warehouse, events_df: DataFrame | None = None
) -> DataFrame:
    """Delete partial batches written by failed or unfinished loads.

    ``events_df`` is the run event log used to identify them. It defaults to the warehouse's log.
    """
    events_df = warehouse.run_events.read() if events_df is None else events_df
    return purge(warehouse, find_partial_batches(events_df))


def purge_batches_by_id(
    warehouse: Warehouse, batch_ids: Iterable[str | None]
) -> DataFrame:
    """Delete the given batches. ``None`` matches rows with a null ``batch_id``."""
    id_rows = [{"batch_id": batch_id} for batch_id in set(batch_ids)]
    return purge(
        warehouse, create_metadata_df(warehouse.spark, id_rows, {"batch_id": "string"})
    )


def purge_all(warehouse: Warehouse) -> DataFrame:
    """Delete every batch."""
    return purge(
        warehouse, warehouse.raw_transactions.read().select("batch_id").distinct()
    )


def purge(warehouse: Warehouse, targets_df: DataFrame) -> DataFrame:
    """Delete the transactions and quarantined rows of each distinct ``batch_id`` in ``targets_df``.

    Other batches are not rewritten, and the source files of purged batches can be reloaded. Returns
    every previously stored batch with its row count before the purge and a recount after it.
    """
    bronze = warehouse.raw_transactions
    purge_flags_df = targets_df.selectExpr("batch_id", "true AS chosen")
    batches_df = null_safe_join(
        list_stored_batches(bronze.read()), purge_flags_df, ["batch_id"]
    )
    before_df = checkpoint(
        batches_df.selectExpr(
            "batch_id", "stored_rows AS rows_before", "chosen IS TRUE AS purged"
        )
    )
    to_purge_df = before_df.filter("purged").select("batch_id", "rows_before")
    if (events := warehouse.run_events).has_partition(LOAD_JOB):
        loaded_df = events.read([LOAD_JOB]).join(
            events.read([PURGE_JOB]), "batch_id", "left_anti"
        )
        empty_batches_df = targets_df.join(loaded_df, "batch_id", "left_semi").join(
            before_df, "batch_id", "left_anti"
        )
        to_purge_df = to_purge_df.union(empty_batches_df.selectExpr("batch_id", "0"))
    for batch_sizes in batched(
        checkpoint(to_purge_df).toLocalIterator(), FILES_PER_PASS
    ):
        log.info(
            "Deleting these batches and their rows from %s: %s",
            bronze.path,
            dict(batch_sizes),
        )
        runs = [
            Run(batch_id, rows_processed=row_count)
            for batch_id, row_count in batch_sizes
        ]
        with audited(warehouse, PURGE_JOB, *runs):
            for table in (warehouse.transaction_quarantine, bronze):
                table.empty_partitions([safe_name(run.batch_id) for run in runs])
    after_df = null_safe_join(
        before_df, list_stored_batches(bronze.read()), ["batch_id"]
    )
    return after_df.select(
        *before_df.columns, F.zeroifnull("stored_rows").alias("rows_after")
    )


def purge_and_reload(
    warehouse: Warehouse, batch_ids: Iterable[str], landing_dir: str
) -> tuple[DataFrame, list[Run]]:
    """Delete the given batches and reload their files from ``landing_dir`` as new batches.

    Returns the :func:`purge` report and the load runs. The directory is listed first so that an
    invalid path fails before anything is deleted.
    """
    deliveries = landing.list_deliveries(warehouse.spark, landing_dir)
    purge_report_df = checkpoint(purge_batches_by_id(warehouse, batch_ids))
    return purge_report_df, FeedLoader.for_transactions(warehouse).load(deliveries)


def recreate_accounts(
    warehouse: Warehouse, landing_dir: str | None = None
) -> list[Run]:
    """Recreate the bronze accounts table with its declared schema and reload ``landing_dir``.

    The directory is listed first so that an invalid path fails before the table is dropped.
    """
    deliveries = (
        []
        if landing_dir is None
        else landing.list_deliveries(warehouse.spark, landing_dir)
    )
    warehouse.raw_accounts.recreate()
    return FeedLoader.for_accounts(warehouse).load(deliveries, again=True)
