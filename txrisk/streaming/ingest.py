"""Streaming ingestion of new files and rows into the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.cleaning import TRANSFER_DEDUP_KEY, build_rate_lookup
from txrisk.plans.ingest import FILES_PER_PASS, FeedLoader
from txrisk.plans.silver import merge_transfers
from txrisk.sources import filesystem, landing
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse
from txrisk.streaming.runner import for_each_delivery

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Watermarks need a zoned timestamp and start in 1970, so measure wall-clock times from year 0.
EVENT_MICROS = "(txn_timestamp - TIMESTAMP_NTZ '0000-01-01') div INTERVAL 1 MICROSECOND"


def start_ingestion_stream(
    warehouse: Warehouse, landing_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load transfer files into bronze as they arrive in ``landing_dir``.

    The stream contains the paths of new files. The batch loader reads their lines in splits, and
    its audit log makes micro-batch replays idempotent. Spark reports each path only once, so
    files with the same name must arrive in different subdirectories.
    """
    filesystem.require_exists(warehouse.spark, landing_dir, "landing folder")
    loader = FeedLoader.for_transactions(warehouse)
    new_files_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_PASS)
        .load(filesystem.literal(landing_dir))
        .select(landing.delivery_path(F.col("_metadata.file_path")).alias("path"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        paths = {row.path for row in batch_df.collect()}
        loader.load(landing.list_deliveries_at(warehouse.spark, landing_dir, paths))

    return for_each_delivery(
        new_files_df, warehouse, "load_transactions", process_batch, trigger_interval
    )


def start_cleaning_stream(
    warehouse: Warehouse,
    bronze_table: Table,
    rates_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned bronze rows to silver, dropping duplicates however far apart they arrive.

    Rows are deduplicated against silver itself, which avoids an unbounded state store.
    """
    rate_lookup = build_rate_lookup(rates_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_transfers(warehouse, batch_df, rate_lookup)

    return for_each_delivery(
        bronze_table.read_stream(),
        warehouse,
        "clean_transactions",
        process_batch,
        trigger_interval,
    )


def start_bounded_dedup_stream(
    warehouse: Warehouse,
    bronze_table: Table,
    watermark_hours: int = 72,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate transfers within the watermark and append them to ``distinct_transactions``.

    The job never reads its own output, so its cost stays bounded. The trade-off is that rows
    ``watermark_hours`` or more behind the latest one may be dropped. Rows without a timestamp are
    always dropped. An aggregation is used because, unlike ``dropDuplicates``, it collapses
    duplicates before the shuffle. A transfer is new if it has appeared in only one micro-batch.
    """
    distinct_table = warehouse.distinct_transactions.create()
    timestamped_df = bronze_table.read_stream().dropna(subset=["txn_timestamp"])
    time_columns = {
        "event_time": F.timestamp_micros(F.expr(EVENT_MICROS)),
        "delivered_at": F.now(),
    }
    transfers_df = (
        timestamped_df.withColumns(time_columns)
        .withWatermark("event_time", f"{watermark_hours} hours")
        .groupBy("event_time", *TRANSFER_DEDUP_KEY)
        .agg(
            F.min_by(F.struct(*timestamped_df.columns), "id").alias("first_copy"),
            (F.min("delivered_at") == F.max("delivered_at")).alias("is_new"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter("is_new").select(
            "first_copy.*", F.lit(batch_id).alias("delivery_no")
        )
        distinct_table.replace_partitions(new_df)

    return for_each_delivery(
        transfers_df, warehouse, "bounded_dedup", process_batch, trigger_interval
    )
