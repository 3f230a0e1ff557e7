"""Model features for silver transfers, built per feature group or as a full set.

Statistics are computed over the whole table, and no feature uses the label.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.functions.calendar import temporal_features
from txrisk.operators import amounts
from txrisk.operators.graph import (
    HAS_BOTH_ACCOUNTS,
    aggregate_account_pairs,
    build_transfer_edges,
)
from txrisk.operators.keyed import null_safe_join
from txrisk.operators.ordered import OrderedGroups, with_sequential_id
from txrisk.operators.pagerank import pagerank
from txrisk.operators.pages import PAGE_SIZE
from txrisk.operators.profiles import aggregate_sender_totals, with_statistics
from txrisk.operators.skew import Lookup
from txrisk.operators.velocity import order_by_time, with_velocity
from txrisk.runtime import run_concurrently, checkpoint_and_count, stage
from txrisk.schemas import ACCOUNT_PROFILES, LABEL, MODEL_FEATURES, VELOCITY_FEATURES

GRAPH_FEATURES = ["from_pagerank", "to_pagerank", "from_out_degree", "to_in_degree"]
SIGNALS = [
    "is_unusual_hour",
    "is_high_value",
    "is_cross_border",
    "currency_mismatch",
    "is_round_amount",
    "is_rapid_succession",
]

# Avoids division by zero when the receiver has no PageRank.
RANK_RATIO_EPSILON = 1e-8


def pagerank_ratio() -> Column:
    """Return the ratio of the sender's PageRank to the receiver's."""
    return F.col("from_pagerank") / (F.col("to_pagerank") + RANK_RATIO_EPSILON)


def build_rank_lookups(ranks: DataFrame, size_bytes: int) -> tuple[Lookup, Lookup]:
    """Build sender and receiver feature lookups from a PageRank table of size ``size_bytes``."""

    def build_lookup(prefix: str, degree_col: str) -> Lookup:
        aliases = {
            "account_id": "account",
            "pagerank": "pagerank",
            degree_col: degree_col,
        }
        lookup_df = ranks.selectExpr(
            *(f"{old} AS {prefix}_{new}" for old, new in aliases.items())
        )
        return Lookup(lookup_df, [f"{prefix}_account"], size_bytes)

    return build_lookup("from", "out_degree"), build_lookup("to", "in_degree")


def cast_model_features(df: DataFrame) -> DataFrame:
    """Cast model feature columns to their declared types, leaving other columns unchanged."""
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS {MODEL_FEATURES[name]}) AS {name}"
                if name in MODEL_FEATURES
                else name
            )
            for name in df.columns
        )
    )


def with_row_features(df: DataFrame, high_value_threshold: Decimal | None) -> DataFrame:
    """Add row-level features to transfers with profile, PageRank, percentile and velocity columns.

    Missing profile and graph features are filled with 0.
    """
    filled = df.fillna(0, [*amounts.PROFILE_FEATURES.values(), *GRAPH_FEATURES])
    derived_cols = {
        "amount_z_score": amounts.amount_z_score(),
        "pagerank_ratio": pagerank_ratio(),
    }
    return _with_signals(filled.withColumns(derived_cols), high_value_threshold)


def gold_features(transfers: DataFrame) -> DataFrame:
    """Add all 33 model features to a stored silver table.

    Table-wide statistics are computed concurrently before the transfers are shuffled. Receiver
    features are joined first, while the rows are narrow. For non-skewed senders, one shuffle then
    serves both windows and the join with sender statistics. Only the rows of skewed senders, whose
    number is bounded, are sliced once by amount and once by time.
    """
    total_rows = transfers.count()
    (senders, receivers), threshold, by_amount, by_time = run_concurrently(
        transfers.sparkSession,
        lambda: _build_account_lookups(transfers),
        lambda: amounts.compute_high_value_threshold(transfers),
        lambda: amounts.order_by_amount(transfers, total_rows=total_rows),
        lambda: order_by_time(transfers, total_rows=total_rows),
    )
    with_receivers = receivers.attach(transfers, "transaction_id")
    non_skewed, skewed, is_skewed = _compute_sender_window_features(
        with_receivers, by_amount, by_time
    )
    enriched = non_skewed.join(senders.join_side(), "from_account", "left").unionByName(
        null_safe_join(
            skewed, F.broadcast(senders.rows.filter(is_skewed)), senders.keys
        )
    )
    return with_row_features(enriched, threshold)


def _build_account_lookups(transfers: DataFrame) -> tuple[Lookup, Lookup]:
    """Build sender and receiver lookups. Profiles and PageRank share one aggregation by pair."""
    pairs, pair_count = checkpoint_and_count(
        aggregate_account_pairs(transfers).drop("transactions")
    )
    ranking, profiles = run_concurrently(
        transfers.sparkSession,
        lambda: pagerank(pairs.filter(HAS_BOTH_ACCOUNTS), pair_count),
        lambda: _build_profile_lookup(transfers, pairs),
    )
    sender_ranks, receiver_ranks = build_rank_lookups(ranking.accounts, ranking.size)
    return profiles.widened(sender_ranks), receiver_ranks


def _compute_sender_window_features(
    transfers: DataFrame, by_amount: OrderedGroups, by_time: OrderedGroups
) -> tuple[DataFrame, DataFrame, Column]:
    """Add percentile and velocity; return the non-skewed rows, skewed rows and skew predicate.

    Null senders are treated as skewed so that the remaining rows can use a plain equi-join, which
    lets Spark reuse their partitioning.
    """

    def with_window_features(
        df: DataFrame, amount_groups: OrderedGroups, time_groups: OrderedGroups
    ) -> DataFrame:
        # Compute the percentile first, or Spark interleaves the windows and sorts twice for each.
        return with_velocity(
            time_groups, amounts.with_amount_percentile(amount_groups, df)
        )

    is_skewed = by_time.is_cut() | by_amount.is_cut() | F.col("from_account").isNull()
    non_skewed = with_window_features(
        transfers.filter(~is_skewed), by_amount.uncut(), by_time.uncut()
    )
    return (
        non_skewed,
        with_window_features(transfers.filter(is_skewed), by_amount, by_time),
        is_skewed,
    )


def build_amount_features(transfers: DataFrame) -> DataFrame:
    """Add the sender profile, amount z-score, amount percentile and both amount flags."""
    profiles, threshold, by_amount = run_concurrently(
        transfers.sparkSession,
        lambda: _build_profile_lookup(transfers),
        lambda: amounts.compute_high_value_threshold(transfers),
        lambda: amounts.order_by_amount(transfers),
    )
    ranked = amounts.with_amount_percentile(by_amount)
    derived_cols = {
        "amount_z_score": amounts.amount_z_score(),
        **amounts.build_amount_flags(threshold),
    }
    with_profiles = profiles.attach(ranked, "transaction_id", basis=transfers)
    return cast_model_features(with_profiles.withColumns(derived_cols))


def build_network_features(transfers: DataFrame) -> DataFrame:
    """Add PageRank and weighted degree for both accounts, using 0 for those not in the graph."""
    enriched = transfers
    ranking = pagerank(build_transfer_edges(transfers))
    for lookup in build_rank_lookups(ranking.accounts, ranking.size):
        enriched = lookup.attach(enriched, "transaction_id", basis=transfers)
    return enriched.fillna(0, GRAPH_FEATURES).withColumn(
        "pagerank_ratio", pagerank_ratio()
    )


def build_signal_features(transfers: DataFrame) -> DataFrame:
    """Add the features that need no profile or graph data, including the risk signal flags."""
    threshold, by_time = run_concurrently(
        transfers.sparkSession,
        lambda: amounts.compute_high_value_threshold(transfers),
        lambda: order_by_time(transfers),
    )
    return _with_signals(with_velocity(by_time), threshold)


def build_paged_features(transfers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute percentile, high-value and velocity features within pages of consecutive IDs.

    Each page is treated as if it were the whole table, as models trained page by page expect.
    All pages are computed at once.
    """
    if page_size < 1:
        raise InvalidInputError(f"A page must hold at least one row, not {page_size}.")
    total_rows = transfers.count()
    projected = transfers.select(
        "transaction_id",
        "from_account",
        "transaction_date",
        "transaction_hour",
        "amount_usd",
    )
    numbered = with_sequential_id(
        projected, "row_position", ["transaction_id"], total_rows=total_rows
    )
    paged = stage(
        numbered.selectExpr("*", f"(row_position - 1) div {page_size} AS page_no")
    )
    sender_keys = ["page_no", "from_account"]
    page_groups, by_amount, by_time = run_concurrently(
        transfers.sparkSession,
        lambda: amounts.order_by_amount(paged, ["page_no"], total_rows),
        lambda: amounts.order_by_amount(paged, sender_keys, total_rows),
        lambda: order_by_time(paged, sender_keys, total_rows),
    )
    ranked = amounts.with_amount_percentile(
        by_amount, amounts.with_group_high_value(page_groups)
    )
    id_cols = ["transaction_id", "row_position", "page_no"]
    feature_cols = ["amount_percentile", "is_high_value", *VELOCITY_FEATURES]
    return with_velocity(by_time, ranked).selectExpr(*id_cols, *feature_cols)


def describe_features(training_df: DataFrame) -> DataFrame:
    """Return one row per non-label column, with its min, max, mean and the table's row counts."""

    def summarize_feature(name: str) -> Column:
        value = F.col(name).cast("double")
        stats = {
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": F.avg(value),
        }
        return F.struct(
            *(stat.alias(stat_name) for stat_name, stat in stats.items())
        ).alias(name)

    summaries = [
        summarize_feature(name) for name in training_df.columns if name != LABEL
    ]
    counts = {
        "row_count": F.count("*"),
        "labelled_rows": F.count(LABEL),
        "laundering_rows": F.count_if(LABEL),
    }
    wide_df = training_df.agg(
        *(count.alias(name) for name, count in counts.items()), *summaries
    )
    long_df = wide_df.unpivot(list(counts), None, "feature_name", "summary")
    return long_df.select("feature_name", *counts, "summary.*")


def _with_signals(df: DataFrame, high_value_threshold: Decimal | None) -> DataFrame:
    flagged = df.withColumns(
        temporal_features() | amounts.build_amount_flags(high_value_threshold)
    )
    signal_count = F.expr(" + ".join(f"int({name})" for name in SIGNALS))
    return cast_model_features(
        flagged.withColumn("suspicious_signal_count", signal_count)
    )


def _build_profile_lookup(
    transfers: DataFrame, pairs: DataFrame | None = None
) -> Lookup:
    profiles = with_statistics(aggregate_sender_totals(transfers, pairs)).selectExpr(
        *ACCOUNT_PROFILES
    )
    return Lookup.computed(amounts.to_sender_features(profiles), ["from_account"])
