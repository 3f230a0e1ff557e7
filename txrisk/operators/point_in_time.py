"""Point-in-time sender features that use only prior transfers to avoid data leakage in training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import is_unusual_hour
from txrisk.functions.numbers import (
    distance_from_mean,
    percentage,
    safe_divide,
    z_score,
)
from txrisk.operators.ordered import count_before, sum_before
from txrisk.operators.velocity import order_by_time, with_velocity
from txrisk.runtime import stage
from txrisk.schemas import MONEY_TOTAL_TYPE, VELOCITY_FEATURES

PRIOR_FEATURES = [
    "prior_transactions",
    "prior_volume",
    "prior_avg_amount",
    "prior_std_amount",
    "prior_counterparties",
    "prior_cross_border_pct",
    "prior_unusual_hour_pct",
    "prior_z_score",
]


def with_prior_features(transfers_df: DataFrame) -> DataFrame:
    """Add ``PRIOR_FEATURES`` and the velocity features, which use the same sort order.

    Each statistic is a running sum, so a sender of any size can be split into slices. Distinct
    counterparties are counted by summing first-contact flags. Variance is computed from Welford's
    increments, which are never negative and are exactly 0 while all amounts are equal.
    """
    total_rows = transfers_df.count()
    pair_groups = order_by_time(
        transfers_df, ["from_account", "to_account"], total_rows
    )
    flagged_df = pair_groups.accumulate(contacts=count_before()).selectExpr(
        *transfers_df.columns,
        "int(contacts = 0 AND to_account IS NOT NULL) AS is_first_contact",
    )

    count_col = "prior_transactions"
    deviation = distance_from_mean("amount_usd", "prior_volume", count_col)
    sender_groups = (
        order_by_time(stage(flagged_df), total_rows=total_rows)
        .extended(
            prior_transactions=count_before(),
            prior_volume=sum_before("amount_usd"),
            prior_counterparties=sum_before("is_first_contact"),
            cross_border=sum_before(F.col("is_cross_border").cast("int")),
            unusual_hour=sum_before(is_unusual_hour().cast("int")),
        )
        .extended(
            squares=sum_before(
                deviation**2 * F.expr(f"{count_col} / ({count_col} + 1)")
            )
        )
    )
    statistics = {
        "prior_volume": F.col("prior_volume").cast(MONEY_TOTAL_TYPE),
        "prior_avg_amount": safe_divide(
            F.col("prior_volume").cast("double"), count_col
        ),
        "prior_std_amount": F.expr(
            f"if({count_col} > 1, sqrt(squares / ({count_col} - 1)), 0)"
        ),
        "prior_cross_border_pct": percentage("cross_border", count_col),
        "prior_unusual_hour_pct": percentage("unusual_hour", count_col),
    }
    prior_z_score = z_score(deviation, "prior_std_amount")
    features_df = (
        with_velocity(sender_groups)
        .withColumns(statistics)
        .withColumn("prior_z_score", prior_z_score)
    )
    return features_df.selectExpr(
        *transfers_df.columns, *PRIOR_FEATURES, *VELOCITY_FEATURES
    )
