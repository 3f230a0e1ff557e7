"""Exact two-sample Kolmogorov-Smirnov tests of later periods against a baseline period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import kolmogorov_p_value
from txrisk.operators.ordered import OrderedGroups, sum_all, sum_before
from txrisk.operators.skew import Lookup
from txrisk.operators.velocity import order_by_time, with_velocity
from txrisk.runtime import checkpoint, run_concurrently, measured
from txrisk.schemas import DRIFT_TEST

SIGNIFICANCE_LEVEL = 0.05

MONITORED_FEATURES = [
    "amount_usd",
    "transaction_hour",
    "day_of_week",
    "is_cross_border",
    "currency_mismatch",
    "hours_since_last_txn",
    "txns_same_day",
]
REQUEST_FEATURES = [
    "amount_usd",
    "is_cross_border",
    "currency_mismatch",
    "day_of_week",
    "is_unusual_hour",
    "hours_since_last_txn",
    "txns_same_day",
    "suspicious_signal_count",
]


def count_feature_values(
    df: DataFrame, features: Sequence[str], period_col: str
) -> DataFrame:
    """Count the occurrences of each ``value`` per ``feature_name`` and period."""
    numeric_df = df.selectExpr(
        period_col, *(f"double({name}) AS {name}" for name in features)
    )
    unpivoted = numeric_df.unpivot(period_col, None, "feature_name", "value")
    return unpivoted.groupBy("feature_name", period_col, "value").count()


def run_ks_tests(counts: DataFrame, key_col: str, period_col: str) -> DataFrame:
    """Run a KS test for each key and period against that key's baseline (the null period).

    ``counts`` must have one ``count`` per key, period and ``value``. The largest CDF difference
    occurs at or just below a value of the current period, so the baseline is scanned once for all
    periods instead of being replicated for each. Keys without a baseline produce no rows.
    """
    counts, metrics = measured(
        checkpoint, counts, rows=F.count("*"), later=F.count(period_col)
    )
    is_current = F.col(period_col).isNotNull()
    key_groups = OrderedGroups(counts, [key_col], ["value", period_col]).cut_counts(
        metrics["rows"]
    )
    current_counts = counts.filter(is_current)
    period_groups = OrderedGroups(
        current_counts, [key_col, period_col], ["value"]
    ).cut_counts(metrics["later"])
    baseline_count = F.when(~is_current, F.col("count"))
    cumulative = key_groups.accumulate(
        reference_up_to=sum_before(baseline_count),
        reference_at=sum_before(baseline_count, per=["value"]),
        reference_rows=sum_all(baseline_count),
        reference_sum=sum_all(baseline_count * F.col("value")),
    )
    cumulative = period_groups.accumulate(
        cumulative.filter(is_current),
        current_below=sum_before("count"),
        current_rows=sum_all("count"),
    )
    cdf_diff_at = (
        "reference_up_to / reference_rows - (current_below + count) / current_rows"
    )
    cdf_diff_below = "(reference_up_to - reference_at) / reference_rows - current_below / current_rows"
    results = (
        cumulative.filter("reference_rows > 0")
        .groupBy(key_col, period_col, "reference_rows", "current_rows")
        .agg(
            F.expr(
                f"max(greatest(abs({cdf_diff_at}), abs({cdf_diff_below}))) AS ks_statistic"
            ),
            F.expr("max(reference_sum / reference_rows) AS reference_mean"),
            F.expr("sum(count * value) / sum(count) AS current_mean"),
        )
    )
    p_value = kolmogorov_p_value(
        F.expr("ks_statistic / sqrt(1 / reference_rows + 1 / current_rows)")
    )
    results = results.withColumns(
        {"p_value": p_value, "drift_detected": p_value < SIGNIFICANCE_LEVEL}
    )
    return results.selectExpr(key_col, period_col, *DRIFT_TEST)


def detect_weekly_feature_drift(
    transfers: DataFrame, baseline_days: int = 28, window_days: int = 7
) -> DataFrame:
    """Test each post-baseline window for feature drift. Windows are labelled by their last day."""
    first_day, by_time = run_concurrently(
        transfers.sparkSession,
        lambda: transfers.agg(F.min(F.unix_date("transaction_date"))).first()[0],
        lambda: order_by_time(transfers),
    )
    day_offset = f"(unix_date(transaction_date) - ({(first_day or 0) + baseline_days}))"
    window_end = (
        f"date_add(transaction_date, {window_days - 1} - {day_offset} % {window_days})"
    )
    features_df = with_velocity(by_time).selectExpr(
        "*",
        "weekday(transaction_date) AS day_of_week",
        f"if({day_offset} >= 0, {window_end}, NULL) AS evaluation_date",
    )
    counts = count_feature_values(features_df, MONITORED_FEATURES, "evaluation_date")
    return run_ks_tests(counts, "feature_name", "evaluation_date")


def detect_daily_score_drift(scored: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Test each model version's daily scores against those of its first ``baseline_days`` days."""
    daily_counts = checkpoint(
        scored.groupBy("model_version", "transaction_date", "fraud_probability").count()
    )
    first_dates = daily_counts.groupBy("model_version").agg(
        F.min("transaction_date").alias("first_date")
    )
    with_first_date = Lookup.computed(first_dates, ["model_version"]).attach(
        daily_counts, "fraud_probability"
    )
    is_after_baseline = f"datediff(transaction_date, first_date) >= {baseline_days}"
    counts = with_first_date.groupBy(
        "model_version",
        F.expr(f"if({is_after_baseline}, transaction_date, NULL) AS evaluation_date"),
        F.expr("double(fraud_probability) AS value"),
    ).agg(F.sum("count").alias("count"))
    return run_ks_tests(counts, "model_version", "evaluation_date")


def detect_request_drift(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Test the features of scoring requests for drift against the model's training data."""
    feature_exprs = [f"double({name}) AS {name}" for name in REQUEST_FEATURES]
    baseline = training_df.selectExpr(*feature_exprs, "NULL AS is_request")
    combined = baseline.unionByName(
        requests_df.selectExpr(*feature_exprs, "true AS is_request")
    )
    counts = count_feature_values(combined, REQUEST_FEATURES, "is_request")
    return run_ks_tests(counts, "feature_name", "is_request").drop("is_request")
