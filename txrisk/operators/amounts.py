"""Transfer amount features, relative to the sender and to all transfers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import distance_from_mean, money_sum, z_score
from txrisk.operators.ordered import OrderedGroups, count_all, count_before
from txrisk.operators.quantiles import compute_amount_quantile
from txrisk.schemas import ACCOUNT_PROFILES, MODEL_FEATURES, MONEY_TYPE

HIGH_VALUE_SHARE = Decimal("0.95")
HIGH_VALUE_QUANTILE = 1000
ROUND_AMOUNT_MULTIPLE = ["amount_usd", "transaction_id"]
RANK_COLUMNS = ["first_tie", "last_tie", "ranked"]
PROFILE_FEATURES = {
    name: f"from_{name}" for name in ACCOUNT_PROFILES if name != "from_account"
}


def compute_high_value_threshold(transfers: DataFrame) -> Decimal | None:
    """Return the exact 95th percentile of all amounts, or ``None`` if there are none."""
    return compute_amount_quantile(transfers, "amount_usd", HIGH_VALUE_SHARE)


def summarize_high_value_transfers(transfers: DataFrame) -> DataFrame:
    """Return one row with the threshold and the count and volume of transfers at or above it."""
    threshold = compute_high_value_threshold(transfers)
    return transfers.withColumns(build_amount_flags(threshold)).agg(
        F.count("*").alias("transactions"),
        F.lit(threshold).cast("double").alias("threshold_usd"),
        F.zeroifnull(F.sum("is_high_value")).alias("high_value_transactions"),
        money_sum("amount_usd", where="is_high_value = 1").alias("high_value_usd"),
    )


def build_amount_flags(threshold: Decimal | None) -> dict[str, Column]:
    """Build flags for round amounts (multiples of 1000) and amounts at or above ``threshold``."""
    is_round = f"bigint(amount_usd) % {HIGH_VALUE_QUANTILE} = 0 AND amount_usd = bigint(amount_usd)"
    return {
        "is_round_amount": F.expr(f"int({is_round})"),
        "is_high_value": (F.col("amount_usd") >= (threshold or 0)).cast("int"),
    }


def to_sender_features(profiles: DataFrame) -> DataFrame:
    """Rename and cast profile columns to features, and add the inputs of :func:`amount_z_score`.

    The mean is split into whole cents and a remainder so that amounts can be compared with it
    exactly, without high-precision decimal arithmetic on every transfer.
    """
    total_col = "account_total_volume"
    count_col = "account_total_transactions"
    with_mean = profiles.withColumn(
        "mean_in_cents", F.expr(f"CAST({total_col} / {count_col} AS {MONEY_TYPE})")
    )
    with_mean = with_mean.withColumn(
        "mean_rounding", distance_from_mean("mean_in_cents", total_col, count_col)
    )
    feature_exprs = (
        f"CAST({name} AS {MODEL_FEATURES[feature]}) AS {feature}"
        for name, feature in PROFILE_FEATURES.items()
    )
    return with_mean.selectExpr("*", *feature_exprs).drop(*PROFILE_FEATURES)


def amount_z_score() -> Column:
    """Return the amount z-score for transfers joined with :func:`to_sender_features` output."""
    deviation = F.expr("double(amount_usd - mean_in_cents) + mean_rounding")
    return z_score(deviation, "from_account_std_amount")


def order_by_amount(
    transfers: DataFrame,
    keys: Sequence[str] = ("from_account",),
    total_rows: int | None = None,
) -> OrderedGroups:
    """Group transfers by ``keys`` (the sender by default), ordered by ascending amount."""
    return OrderedGroups.of(transfers, keys, ROUND_AMOUNT_MULTIPLE, total_rows)


def with_amount_percentile(
    groups: OrderedGroups, target_df: DataFrame | None = None
) -> DataFrame:
    """Add each amount's percentile rank in its group, in (0, 100]. Ties get their average rank."""
    percentile = F.expr("50 * (first_tie + last_tie) / ranked")
    return (
        _with_ranks(groups, target_df)
        .withColumn("amount_percentile", percentile)
        .drop(*RANK_COLUMNS)
    )


def with_group_high_value(
    groups: OrderedGroups, target_df: DataFrame | None = None
) -> DataFrame:
    """Flag amounts at or above the 95th percentile of their group.

    An amount qualifies if the highest rank among its ties is at or after the percentile's
    position, which avoids interpolating a threshold and joining it back.
    """
    is_high_value = F.expr(f"int(last_tie - 1 >= {HIGH_VALUE_SHARE} * (ranked - 1))")
    return (
        _with_ranks(groups, target_df)
        .withColumn("is_high_value", is_high_value)
        .drop(*RANK_COLUMNS)
    )


def _with_ranks(groups: OrderedGroups, target_df: DataFrame | None) -> DataFrame:
    """Add the 1-based minimum and maximum rank among tied amounts, and the group size."""
    if groups.cuts is None:
        running_window = Window.partitionBy(*groups.keys).orderBy("amount_usd")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranks = (
            F.rank().over(running_window),
            F.count("*").over(running_window),
            F.count("*").over(full_window),
        )
        return (groups.rows if target_df is None else target_df).withColumns(
            dict(zip(RANK_COLUMNS, ranks))
        )
    counts = {
        "earlier": count_before(),
        "earlier_ties": count_before(per=["amount_usd"]),
        "ties": count_all(per=["amount_usd"]),
    }
    with_counts = groups.accumulate(target_df, ranked=count_all(), **counts)
    lower_count = F.expr("earlier - earlier_ties")
    ranks = {"first_tie": lower_count + 1, "last_tie": lower_count + F.col("ties")}
    return with_counts.withColumns(ranks).drop(*counts)
