"""Validate and deduplicate the prediction log, and build transfer risk reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import money_sum
from txrisk.functions.risk import DEFAULT_THRESHOLD, HIGH_RISK, risk_level
from txrisk.operators.keyed import last_per_key, top_per_key
from txrisk.operators.register import get_latest_accounts
from txrisk.operators.skew import Lookup
from txrisk.schemas import LABEL

SCORE_KEY = ["model_version", "transaction_id"]
IS_VALID_PROBABILITY = "fraud_probability BETWEEN 0 AND 1"
ORPHAN_REASONS = ["missing_id", "unknown_id"]


def get_latest_scores(predictions_df: DataFrame) -> DataFrame:
    """Return the latest valid score for each model version and transfer."""
    valid_df = predictions_df.dropna(subset=SCORE_KEY).filter(IS_VALID_PROBABILITY)
    return last_per_key(valid_df, SCORE_KEY, "prediction_id")


def join_scores_to_transfers(
    predictions_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Join the latest scores to their transfers, dropping unmatched scores."""
    return get_latest_scores(predictions_df).join(transfers_df, "transaction_id")


def get_labelled_scores(
    predictions_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Return the rows of :func:`join_scores_to_transfers` that have a ground-truth label."""
    return join_scores_to_transfers(predictions_df, transfers_df.dropna(subset=[LABEL]))


def with_rejection_reason(
    predictions_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with each prediction's first failed check, or null if it is valid."""
    ids_df = transfers_df.selectExpr("transaction_id", "true AS known")
    id_lookup = Lookup.stored(ids_df, ["transaction_id"])
    reason_sql = f"""CASE
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN known IS NULL THEN 'unknown_id'
        WHEN model_version IS NULL THEN 'missing_version'
        WHEN ({IS_VALID_PROBABILITY}) IS NOT TRUE THEN 'bad_probability'
    END"""
    return (
        id_lookup.attach(predictions_df, "prediction_id")
        .withColumn("reason", F.expr(reason_sql))
        .drop("known")
    )


def find_orphan_scores(predictions_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Return predictions with no matching transfer."""
    return with_rejection_reason(predictions_df, transfers_df).filter(
        F.col("reason").isin(ORPHAN_REASONS)
    )


def summarize_risk_bands(scored_df: DataFrame) -> DataFrame:
    """Summarize transfer counts, volume and known laundering per model version and risk band."""
    risk_band = risk_level("fraud_probability").alias("risk_level")
    bands_df = scored_df.groupBy("model_version", risk_band).agg(
        F.count("*").alias("transactions"),
        money_sum("amount_usd").alias("volume_usd"),
        F.count_if(F.col("fraud_probability") >= DEFAULT_THRESHOLD).alias("alerts"),
        F.count_if(LABEL).alias("laundering_transactions"),
        F.expr("double(sum(fraud_probability)) / count(*) AS mean_probability"),
    )
    version_total = F.sum("transactions").over(Window.partitionBy("model_version"))
    return bands_df.withColumn("band_share", F.col("transactions") / version_total)


def build_review_queue(
    scored_df: DataFrame, accounts_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each model version's highest-scoring transfers, with the sending account's owner."""
    order_by = [F.desc("fraud_probability"), F.asc("transaction_id")]
    queue_df = top_per_key(
        scored_df, "model_version", order_by, top_n, "risk_rank", "transaction_id"
    )
    owners_df = get_latest_accounts(accounts_df).withColumnRenamed(
        "account_id", "from_account"
    )
    return queue_df.join(owners_df, "from_account", "left").select(
        "model_version",
        "risk_rank",
        "transaction_id",
        "fraud_probability",
        risk_level("fraud_probability").alias("risk_level"),
        "transaction_date",
        "from_account",
        "to_account",
        "amount_usd",
        "entity_id",
        "entity_name",
    )


def aggregate_daily_alerts(
    predictions_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Return one row per transfer and day on which any model raised an alert for it."""
    is_alert = f"fraud_probability BETWEEN {DEFAULT_THRESHOLD} AND 1"
    alerts_df = (
        predictions_df.filter(f"{is_alert} AND prediction_timestamp IS NOT NULL")
        .groupBy("transaction_id", F.expr("date(prediction_timestamp) AS alert_date"))
        .agg(F.max("fraud_probability").alias("max_probability"))
    )
    details_df = transfers_df.select("transaction_id", "from_account", "amount_usd")
    return alerts_df.join(details_df, "transaction_id")


def alert_counts(alerts_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_daily_alerts` by sending account and day."""
    return alerts_df.groupBy("from_account", "alert_date").agg(
        F.count("*").alias("alerted_transactions"),
        money_sum("amount_usd").alias("alerted_usd"),
        F.count_if(F.col("max_probability") >= HIGH_RISK).alias(
            "high_risk_transactions"
        ),
        F.max("max_probability").alias("max_probability"),
    )
