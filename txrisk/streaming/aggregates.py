"""Running features and daily totals, with state kept in tables instead of a state store.

These jobs accept arbitrarily late rows, so their state could never expire. Tables allow pruning
by date, and a hot sender's rows are pre-aggregated or split before being combined with the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.calendar import wall_clock_epoch_hour
from txrisk.operators import profiles, scores
from txrisk.operators.keyed import prune_to_id_range
from txrisk.operators.velocity import arrival_velocity
from txrisk.runtime import run_concurrently
from txrisk.schemas import SENDER_DAY
from txrisk.sources.tables import Table
from txrisk.sources.warehouse import Warehouse
from txrisk.streaming.runner import for_each_addition, for_each_delivery


def start_velocity_stream(
    warehouse: Warehouse, silver_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Compute velocity features for each incoming transfer from its sender's history so far."""
    features_table = warehouse.arrival_velocity.create()
    last_hour_table = warehouse.sender_clocks.create()
    daily_counts_table = warehouse.sender_days.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is derived from the stored features, so replaying a micro-batch is idempotent.
        if not features_table.has_partition(batch_id):
            batch_df = batch_df.select(
                "transaction_id", *SENDER_DAY, "transaction_hour"
            )
            affected_weeks = batch_df.agg(
                F.collect_set(daily_counts_table.partitioning.value)
            ).first()[0]
            features_df = arrival_velocity(
                batch_df,
                last_hour_table.read(),
                daily_counts_table.read(affected_weeks),
            )
            features_table.replace_partitions(
                features_df.withColumn("delivery_no", F.lit(batch_id))
            )
        stored_df = features_table.read([batch_id])
        on_time_df = stored_df.filter("NOT is_late")
        last_hour_df = on_time_df.groupBy("from_account").agg(
            F.max(wall_clock_epoch_hour()).alias("last_hour")
        )
        counts_df = stored_df.groupBy(*SENDER_DAY).agg(
            F.max("txns_same_day").alias("day_count")
        )
        run_concurrently(
            warehouse.spark,
            lambda: last_hour_table.commit(last_hour_df, batch_id),
            lambda: daily_counts_table.upsert(counts_df),
        )

    output_tables = [features_table, last_hour_table, daily_counts_table]
    return for_each_addition(
        silver_table,
        output_tables,
        warehouse,
        "velocity",
        process_batch,
        trigger_interval,
    )


def start_daily_volume_stream(
    warehouse: Warehouse, silver_table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily count and volume per sender. Late transfers count toward their event date."""
    volume_table = warehouse.daily_volume.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        volume_table.add_up(
            profiles.daily_volume(batch_df), batch_id, profiles.add_daily_volumes
        )

    return for_each_addition(
        silver_table,
        [volume_table],
        warehouse,
        "daily_volume",
        process_batch,
        trigger_interval,
    )


def start_alert_counts_stream(
    warehouse: Warehouse,
    prediction_log: Table,
    transfers_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily alert counts per sender from a stream of scores for ``transfers_df``.

    The highest-probability alert per transfer and day is upserted, then the affected weeks are
    recounted. A transfer therefore counts once per day, however often it is scored.
    """
    alerts_table = warehouse.alerts
    counts_table = warehouse.alert_counts.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        alerts_df = scores.aggregate_daily_alerts(
            batch_df, prune_to_id_range(batch_df, transfers_df, "transaction_id")
        )
        affected_weeks = alerts_table.upsert(alerts_df, keep_greatest="max_probability")
        counts_table.replace_partitions(
            scores.alert_counts(alerts_table.read(affected_weeks))
        )

    return for_each_delivery(
        prediction_log.read_stream(),
        warehouse,
        "alert_counts",
        process_batch,
        trigger_interval,
    )
