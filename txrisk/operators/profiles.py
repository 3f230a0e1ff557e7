"""Sender activity profiles. Rows with a null ``from_account`` are treated as one sender.

Every aggregate here, including distinct counts, uses partial aggregation before the shuffle, so
even the busiest sender contributes only one row per partition to the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import wall_clock_epoch_hour, is_unusual_hour
from txrisk.functions.numbers import money_sum, percentage
from txrisk.operators.keyed import null_safe_join, top_rows
from txrisk.schemas import ACCOUNT_PROFILES, LAST_INCREMENT

COUNT_COLUMN = "account_total_transactions"
MEAN_EXPR = f"double(account_total_volume) / {COUNT_COLUMN}"


def aggregate_sender_totals(
    transfers_df: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Aggregate the per-sender totals that :func:`with_statistics` uses to build profiles.

    If distinct sender-receiver ``pairs`` are provided, counterparties are counted from them,
    which avoids the largest shuffle.
    """
    totals_df = transfers_df.groupBy("from_account").agg(
        F.count("*").alias(COUNT_COLUMN),
        money_sum("amount_usd").alias("account_total_volume"),
        F.min("amount_usd").alias("account_min_amount"),
        F.max("amount_usd").alias("account_max_amount"),
        F.count_distinct("to_account").alias("unique_counterparties"),
        (F.var_pop("amount_usd") * F.count("*")).alias("squared_deviations"),
        F.count_if("is_cross_border").alias("cross_border_transactions"),
        F.count_if(is_unusual_hour()).alias("unusual_hour_transactions"),
        F.max(wall_clock_epoch_hour()).alias("last_hour"),
    )
    if pairs is None:
        return totals_df
    counterparty_counts_df = pairs.groupBy("from_account").agg(
        F.count("to_account").alias("contacts")
    )
    joined_df = null_safe_join(totals_df, counterparty_counts_df, ["from_account"])
    return joined_df.withColumn("unique_counterparties", F.zeroifnull("contacts")).drop(
        "contacts"
    )


def with_statistics(totals_df: DataFrame) -> DataFrame:
    """Add the mean, sample standard deviation, and cross-border and unusual-hour percentages."""
    stddev_expr = f"sqrt(squared_deviations / ({COUNT_COLUMN} - 1))"
    amounts_differ = "account_min_amount < account_max_amount"
    return totals_df.withColumns(
        {
            "account_avg_amount": F.expr(MEAN_EXPR),
            "account_std_amount": F.expr(f"if({amounts_differ}, {stddev_expr}, 0)"),
            "account_cross_border_pct": percentage(
                "cross_border_transactions", COUNT_COLUMN
            ),
            "account_unusual_hour_pct": percentage(
                "unusual_hour_transactions", COUNT_COLUMN
            ),
        }
    )


def account_profiles(transfers_df: DataFrame) -> DataFrame:
    """Compute the nine profile statistics for each sender."""
    return with_statistics(aggregate_sender_totals(transfers_df)).selectExpr(
        *ACCOUNT_PROFILES
    )


def add_profiles(combined_df: DataFrame) -> DataFrame:
    """Merge stored and incremental totals. Expects at most one row of each per sender.

    The incremental row must count only counterparties not already counted in the stored row.
    Squared deviations are merged with the Chan-Golub-LeVeque pairwise formula to preserve precision.
    """
    between_group_ss = f"pow(max({MEAN_EXPR}) - min({MEAN_EXPR}), 2) * min({COUNT_COLUMN}) * max({COUNT_COLUMN}) / sum({COUNT_COLUMN})"
    additive_cols = [
        COUNT_COLUMN,
        "account_total_volume",
        "unique_counterparties",
        "cross_border_transactions",
        "unusual_hour_transactions",
    ]
    totals_df = combined_df.groupBy("from_account").agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        *(F.min(name).alias(name) for name in ["account_min_amount", "first_load"]),
        *(
            F.max(name).alias(name)
            for name in ["account_max_amount", "last_hour", LAST_INCREMENT]
        ),
        F.expr(f"sum(squared_deviations) + {between_group_ss} AS squared_deviations"),
    )
    return with_statistics(totals_df)


def top_senders(transfers_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top non-null senders by USD volume, with their share of cross-bank transfers."""
    non_null_df = transfers_df.filter("from_account IS NOT NULL")
    senders_df = non_null_df.groupBy("from_account").agg(
        money_sum("amount_usd").alias("total_volume_usd"),
        F.count("*").alias("transactions"),
        F.count_distinct("to_account").alias("unique_counterparties"),
        F.count_if("is_laundering").alias("laundering_transactions"),
        (100.0 * F.count_if("is_cross_border") / F.count("*")).alias(
            "cross_border_pct"
        ),
    )
    order_by = [F.desc("total_volume_usd"), F.asc("from_account")]
    return top_rows(senders_df, order_by, limit, "sender_rank")


def daily_volume(transfers_df: DataFrame) -> DataFrame:
    """Aggregate transaction counts and USD volume per sender and day."""
    return transfers_df.groupBy("from_account", "transaction_date").agg(
        F.count("*").alias("transactions"),
        money_sum("amount_usd").alias("volume_usd"),
        F.max("amount_usd").alias("max_amount_usd"),
        F.count_if("is_cross_border").alias("cross_border_transactions"),
        F.count_if(is_unusual_hour()).alias("unusual_hour_transactions"),
    )


def add_daily_volumes(volumes_df: DataFrame) -> DataFrame:
    """Merge stored and incremental :func:`daily_volume` rows per sender and day."""
    count_cols = [
        "transactions",
        "cross_border_transactions",
        "unusual_hour_transactions",
    ]
    return volumes_df.groupBy("from_account", "transaction_date").agg(
        *(F.sum(name).alias(name) for name in [*count_cols, "volume_usd"]),
        *(F.max(name).alias(name) for name in ["max_amount_usd", LAST_INCREMENT]),
    )
