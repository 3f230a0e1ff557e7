"""Per-sender transaction velocity features. Times are whole wall-clock hours, as in silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import wall_clock_epoch_hour
from txrisk.operators.ordered import OrderedGroups, count_before, max_before
from txrisk.operators.skew import Lookup
from txrisk.runtime import run_concurrently

# Sentinel gap for a sender's first transfer.
DEFAULT_HOURS_SINCE_LAST_TXN = 999
TIME_ORDER = ["transaction_date", "transaction_hour"]


def order_by_time(
    transfers_df: DataFrame,
    keys: Sequence[str] = ("from_account",),
    total_rows: int | None = None,
) -> OrderedGroups:
    """Group transfers by ``keys`` (the sender by default), ordered by time and then ID."""
    return OrderedGroups.of(
        transfers_df, keys, [*TIME_ORDER, "transaction_id"], total_rows
    )


def hours_since(last_hour: Column) -> Column:
    """Return the hours elapsed since ``last_hour``, floored at 0, or the sentinel if it is null."""
    gap = F.when(last_hour.isNull(), DEFAULT_HOURS_SINCE_LAST_TXN).otherwise(
        wall_clock_epoch_hour() - last_hour
    )
    return F.greatest(gap, F.lit(0)).cast("double")


def with_velocity(
    ordered_groups: OrderedGroups, target_df: DataFrame | None = None
) -> DataFrame:
    """Add hours since the previous transfer, a rapid-succession flag and a running daily count."""
    df = ordered_groups.accumulate(
        target_df,
        previous_hour=max_before(wall_clock_epoch_hour()),
        earlier_today=count_before(per=["transaction_date"]),
    )
    gap = hours_since(F.col("previous_hour"))
    feature_cols = {
        "hours_since_last_txn": gap,
        "is_rapid_succession": (gap < 1).cast("int"),
        "txns_same_day": F.col("earlier_today") + 1,
    }
    return df.withColumns(feature_cols).drop("previous_hour", "earlier_today")


def compute_velocity_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute velocity features for new transfers and the existing rows they change.

    ``load_no`` and ``row_id`` identify rows and break time ties. Each sender is recomputed only
    from the date of its earliest new transfer; earlier history collapses into one placeholder row
    with null IDs that carries the last hour. ``existing_df`` is scanned once.
    """
    id_cols = ["load_no", "row_id"]
    start_dates_df = new_df.groupBy("from_account").agg(
        F.min("transaction_date").alias("first_new_date")
    )
    history_df = Lookup.computed(start_dates_df, ["from_account"]).attach(
        existing_df, "row_id", "inner"
    )
    masked_id_cols = [
        F.expr(f"if(transaction_date >= first_new_date, {name}, NULL) AS {name}")
        for name in id_cols
    ]
    recompute_df = history_df.groupBy("from_account", *masked_id_cols).agg(
        *(F.max_by(name, wall_clock_epoch_hour()).alias(name) for name in TIME_ORDER),
        F.max("hours_since_last_txn").alias("stored_gap"),
        F.max("txns_same_day").alias("stored_count"),
    )
    incoming_df = new_df.select("from_account", *TIME_ORDER, *id_cols)
    combined_df = recompute_df.unionByName(incoming_df, allowMissingColumns=True)
    ordered_groups = OrderedGroups.computed(
        combined_df, ["from_account"], [*TIME_ORDER, *id_cols]
    )
    is_unchanged = (
        "hours_since_last_txn <=> stored_gap AND txns_same_day <=> stored_count"
    )
    updates_df = with_velocity(ordered_groups).filter(
        f"row_id IS NOT NULL AND NOT ({is_unchanged})"
    )
    return updates_df.drop("stored_gap", "stored_count")


def arrival_velocity(
    batch_df: DataFrame, last_hours_df: DataFrame, daily_counts_df: DataFrame
) -> DataFrame:
    """Compute velocity in arrival (``transaction_id``) order. Results are never revised.

    ``last_hours_df`` holds each sender's ``last_hour`` and ``daily_counts_df`` its ``day_count``
    per date, both from before this batch. A transfer is late if it predates an earlier arrival.
    """
    sender_keys = ["from_account"]
    sender_day_keys = ["from_account", "transaction_date"]
    total_rows = batch_df.count()
    by_sender, by_day, last_hour_lookup, daily_count_lookup = run_concurrently(
        batch_df.sparkSession,
        lambda: OrderedGroups.of(batch_df, sender_keys, ["transaction_id"], total_rows),
        lambda: OrderedGroups.of(
            batch_df, sender_day_keys, ["transaction_id"], total_rows
        ),
        lambda: Lookup.matching(last_hours_df, batch_df, sender_keys),
        lambda: Lookup.matching(daily_counts_df, batch_df, sender_day_keys),
    )
    df = by_sender.accumulate(latest_delivered=max_before(wall_clock_epoch_hour()))
    df = by_day.accumulate(df, delivered_today=count_before())
    for lookup in (last_hour_lookup, daily_count_lookup):
        df = lookup.attach(df, "transaction_id", basis=batch_df)
    latest_hour = F.greatest("last_hour", "latest_delivered")
    return df.select(
        *batch_df.columns,
        hours_since(latest_hour).alias("hours_since_last_txn"),
        wall_clock_epoch_hour()
        .eqNullSafe(latest_hour)
        .cast("int")
        .alias("is_rapid_succession"),
        F.expr("coalesce(day_count, 0) + delivered_today + 1 AS txns_same_day"),
        (wall_clock_epoch_hour() < latest_hour).eqNullSafe(True).alias("is_late"),
    )
