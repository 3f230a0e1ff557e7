"""Feature queries over silver transfers, and the money-flow graph used for network features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import calendar
from txrisk.operators import amounts, estimates, features, graph, profiles, velocity
from txrisk.operators.cleaning import clean_transfers
from txrisk.operators.pagerank import pagerank
from txrisk.operators.point_in_time import PRIOR_FEATURES, with_prior_features
from txrisk.plans import gold
from txrisk.queries.cleaning import read_bronze_and_rates
from txrisk.runtime import run_concurrently, stage
from txrisk.schemas import ACCOUNT_PROFILES, LABEL, MODEL_FEATURES, VELOCITY_FEATURES
from txrisk.sources.extracts import read_extract
from txrisk.sources.warehouse import BASE_LOAD, Warehouse

NEW_LOAD = BASE_LOAD + 1


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "processed_transactions")


def _read_new_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned bronze transfers as a single load, keyed by bronze ID."""
    cleaned_df = clean_transfers(*read_bronze_and_rates(spark, data_dir))
    return stage(cleaned_df.withColumnRenamed("raw_id", "transaction_id"))


def create_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with a gold table built from the silver extract."""
    warehouse = Warehouse.temporary(spark)
    gold.build_gold(warehouse, _read_transfers(spark, data_dir))
    return warehouse


def build_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table and return each transfer's label and 33 model features."""
    gold_df = create_gold_warehouse(spark, data_dir).gold.read()
    return gold_df.selectExpr("transaction_id", LABEL, *MODEL_FEATURES)


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sender: count, amount stats, counterparties, cross-border and night rates."""
    return profiles.account_profiles(_read_transfers(spark, data_dir))


def upsert_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sender profiles from silver, upsert cleaned bronze, and tag rows by change type."""
    warehouse = Warehouse.temporary(spark)
    new_df, _ = run_concurrently(
        spark,
        lambda: _read_new_transfers(spark, data_dir),
        lambda: gold.merge_profiles(
            warehouse, _read_transfers(spark, data_dir), BASE_LOAD
        ),
    )
    gold.merge_profiles(warehouse, new_df, NEW_LOAD)
    change_kind = f"""CASE {NEW_LOAD}
        WHEN first_load THEN 'inserted' WHEN last_increment THEN 'updated' ELSE 'unchanged' END"""
    return warehouse.profiles.read().selectExpr(
        *ACCOUNT_PROFILES, f"{change_kind} AS change_kind"
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cyclical hour and weekday encodings, plus weekend, business-hour and night flags."""
    columns = calendar.temporal_features()
    return (
        _read_transfers(spark, data_dir)
        .withColumns(columns)
        .select("transaction_id", *columns)
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transfer with its sender's profile and amount anomaly features."""
    amount_cols = [
        "amount_z_score",
        "amount_percentile",
        "is_round_amount",
        "is_high_value",
    ]
    profile_cols = [
        name for name in MODEL_FEATURES if name in amounts.PROFILE_FEATURES.values()
    ]
    features_df = features.build_amount_features(_read_transfers(spark, data_dir))
    return features_df.selectExpr("transaction_id", *profile_cols, *amount_cols)


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours since the previous transfer and the daily sequence number, per sender."""
    features_df = velocity.with_velocity(
        velocity.order_by_time(_read_transfers(spark, data_dir))
    )
    return features_df.select("transaction_id", *VELOCITY_FEATURES)


def append_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned bronze into silver's velocity features; return inserted and updated rows."""
    warehouse = Warehouse.temporary(spark)
    new_df, _ = run_concurrently(
        spark,
        lambda: _read_new_transfers(spark, data_dir),
        lambda: gold.merge_velocity(
            warehouse, _read_transfers(spark, data_dir), BASE_LOAD
        ),
    )
    gold.merge_velocity(warehouse, new_df, NEW_LOAD)
    changed_df = warehouse.velocity.read().filter(F.col("changed_by_load") == NEW_LOAD)
    origin = f"if(load_no = {BASE_LOAD}, 'history', 'new') AS origin"
    return changed_df.selectExpr(origin, "row_id", *VELOCITY_FEATURES)


def suspicious_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transfer's six rule-based risk flags and the number triggered."""
    signals_df = features.build_signal_features(_read_transfers(spark, data_dir))
    return signals_df.select(
        "transaction_id", *features.SIGNALS, "suspicious_signal_count"
    )


def high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th percentile amount and summarize the transfers at or above it."""
    return amounts.summarize_high_value_transfers(_read_transfers(spark, data_dir))


def paged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile, high-value and velocity features per page of 500,000 rows in ID order."""
    return features.build_paged_features(_read_transfers(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transfer's sender statistics from that sender's earlier transfers only."""
    features_df = with_prior_features(_read_transfers(spark, data_dir))
    return features_df.select("transaction_id", *PRIOR_FEATURES)


def transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the money-flow graph: one edge per sender-receiver pair, weighted by USD amount."""
    return graph.build_transfer_edges(_read_transfers(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's nodes, edges, self-loops and dangling nodes."""
    return graph.summarize_graph(_read_transfers(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's in-degree and out-degree, both USD-weighted and unweighted."""
    return graph.compute_node_degrees(transfer_edges(spark, data_dir)).drop(
        "out_weight", "has_loop"
    )


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's weighted PageRank and the number of iterations run."""
    result = pagerank(transfer_edges(spark, data_dir))
    return result.accounts.selectExpr(
        "account_id", "pagerank", f"{result.iterations} AS rounds"
    )


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transfer with the PageRank and weighted degree of its sender and receiver."""
    features_df = features.build_network_features(_read_transfers(spark, data_dir))
    return features_df.select(
        "transaction_id", *features.GRAPH_FEATURES, "pagerank_ratio"
    )


def refresh_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on silver, merge cleaned bronze, and refresh each rank to within 0.1%."""
    warehouse = Warehouse.temporary(spark)

    def build_base_ranks() -> None:
        gold.merge_edges(warehouse, _read_transfers(spark, data_dir), BASE_LOAD)
        gold.build_ranks(warehouse)

    new_df, _ = run_concurrently(
        spark, lambda: _read_new_transfers(spark, data_dir), build_base_ranks
    )
    gold.merge_edges(warehouse, new_df, NEW_LOAD)
    gold.refresh_ranks(warehouse)
    return warehouse.ranks.read().select("account_id", "pagerank", "is_new")


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's distinct receiver count using a bounded-size sketch."""
    return estimates.approx_counterparties(_read_transfers(spark, data_dir))


def approx_high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall 95th percentile amounts in a single scan."""
    return estimates.approx_high_value_thresholds(_read_transfers(spark, data_dir))


def approx_amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amount's per-sender percentile without sorting the largest senders' rows."""
    percentiles_df = estimates.approx_amount_percentiles(
        _read_transfers(spark, data_dir)
    )
    return percentiles_df.select(
        "transaction_id", "from_account", "amount_usd", "approx_percentile"
    )
