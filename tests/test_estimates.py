"""Tests that estimates stay within their error bounds on inputs large enough to be approximated."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import MAX_AMOUNT
from tests.support import (
    LARGE_DATA_CONF,
    to_sorted_tuples,
    assert_rows_equal,
    collect_by_key,
    get_physical_plan,
    run_sql,
    make_silver_df,
)
from txrisk.operators import curves, estimates, metrics
from txrisk.queries import evaluation, evaluation_sql, features, features_sql
from txrisk.session import settings


@pytest.fixture
def many(spark):
    """Return 120,000 transfers with distinct amounts and receivers, half of them from one sender."""
    return spark.range(120_000).selectExpr(
        "id AS transaction_id",
        "date_add(DATE '2024-01-01', int(id % 3)) AS transaction_date",
        "if(id % 2 = 0, NULL, string(id % 100)) AS from_account",
        "string(id) AS to_account",
        "CAST(id * 7919 % 120000 AS decimal(18,2)) AS amount_usd",
    )


def test_approx_counterparties_is_exact_at_low_cardinality(spark, odd_dir):
    profiles = run_sql(features_sql.ACCOUNT_PROFILES, odd_dir)
    exact = profiles.select(
        ["from_account", "account_total_transactions", "unique_counterparties"]
    )
    assert_rows_equal(
        features.approx_counterparties(spark, odd_dir), to_sorted_tuples(exact)
    )


def test_approx_counterparties_is_accurate_regardless_of_duplicates_and_partitioning(
    many,
):
    def get_hot_key_estimate(transfers_df):
        senders = collect_by_key(
            estimates.approx_counterparties(transfers_df), "from_account"
        )
        return senders[None]["approx_counterparties"]

    assert get_hot_key_estimate(many) == pytest.approx(60_000, rel=0.05)
    assert (
        get_hot_key_estimate(many.union(many).repartition(3))
        == get_hot_key_estimate(many.coalesce(1))
        == get_hot_key_estimate(many)
    )


def test_approx_thresholds_are_close_to_95th_percentile(many):
    amounts = to_sorted_tuples(many.select("amount_usd", "transaction_date"))
    thresholds = estimates.approx_high_value_thresholds(many).collect()
    assert len(thresholds) == 4
    for day, count, threshold in thresholds:
        group_amounts = [
            amount
            for amount, transaction_date in amounts
            if day in (None, transaction_date)
        ]
        assert count == len(group_amounts)
        assert group_amounts.index(threshold) + 1 == pytest.approx(
            0.95 * count, abs=0.001 * count + 1
        )


def test_approx_threshold_is_an_observed_amount(spark, odd_dir, odd):
    transfers_df = make_silver_df(spark, amount_usd=[MAX_AMOUNT - Decimal("0.01")])
    approx_df = estimates.approx_high_value_thresholds(transfers_df).select(
        "approx_threshold_usd"
    )
    assert_rows_equal(
        approx_df.distinct(), to_sorted_tuples(transfers_df.select("amount_usd"))
    )
    assert estimates.approx_high_value_thresholds(transfers_df.limit(0)).isEmpty()
    daily_df = (
        features.approx_high_value_threshold(spark, odd_dir)
        .dropna()
        .drop("transactions")
    )
    observed_df = odd("processed_transactions").select("transaction_date", "amount_usd")
    assert daily_df.count() == 49 and daily_df.subtract(observed_df).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_approx_percentiles_are_accurate_and_monotonic_under_skew(many):
    tied_df = many.withColumn("amount_usd", F.greatest("amount_usd", F.lit(30_000)))
    approx_pdf = estimates.approx_amount_percentiles(tied_df).toArrow().to_pandas()
    pdf = approx_pdf.astype({"amount_usd": float})
    by_sender = pdf.sort_values("amount_usd").groupby("from_account", dropna=False)
    assert (
        100 * by_sender.amount_usd.rank(pct=True) - pdf.approx_percentile
    ).abs().max() <= 0.35
    assert by_sender.approx_percentile.is_monotonic_increasing.all()
    assert len(pdf) == 120_000


@pytest.mark.usefixtures("as_if_large")
def test_approx_percentiles_are_within_tolerance_for_edge_cases(spark, odd_dir):
    exact = run_sql(features_sql.AMOUNT_FEATURES, odd_dir)
    approx_df = features.approx_amount_percentile(spark, odd_dir)
    expected = to_sorted_tuples(exact.select(["transaction_id", "amount_percentile"]))
    assert_rows_equal(
        approx_df.select("transaction_id", "approx_percentile"), expected, tolerance=1.0
    )


def test_approx_percentiles_are_independent_of_partitioning(spark, odd_dir):
    baseline = to_sorted_tuples(features.approx_amount_percentile(spark, odd_dir))
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "7"}):
        assert (
            to_sorted_tuples(features.approx_amount_percentile(spark, odd_dir))
            == baseline
        )


def test_histogram_of_clustered_scores_is_bounded_and_accurate(spark):
    labelled_df = spark.range(200_000).selectExpr(
        "'v' AS model_version",
        "id AS transaction_id",
        "id % 7 = 0 AS is_laundering",
        "CAST(0.5 + pmod(hash(id), 30000) / 1e6 + if(id % 7 = 0, 0.01, 0) AS decimal(7,6))"
        " AS fraud_probability",
    )
    counts_df = curves.count_labels_by_score(labelled_df)
    histogram_df = estimates.build_score_histogram(labelled_df)
    assert "Window" not in get_physical_plan(histogram_df)
    assert histogram_df.count() <= 2 * estimates.SCORE_BINS + 1 < counts_df.count()
    exact_df, approx_df = (
        metrics.quality(curves.compute_operating_points(df)).select(
            "positives", "roc_auc", "pr_auc"
        )
        for df in (counts_df, histogram_df)
    )
    assert_rows_equal(approx_df, to_sorted_tuples(exact_df), tolerance=0.001)


def test_approx_ranking_metrics_match_exact_including_nulls(spark, odd_dir):
    exact = run_sql(evaluation_sql.LEADERBOARD, odd_dir).drop_columns("is_best")
    assert_rows_equal(
        evaluation.approx_ranking_metrics(spark, odd_dir),
        to_sorted_tuples(exact),
        0.002,
    )


def test_approx_drift_is_within_tolerance_for_all_features(spark, small_dir):
    exact = run_sql(evaluation_sql.EXACT_GOLD_DRIFT, small_dir)
    approx = evaluation.approx_gold_drift(spark, small_dir).toArrow()
    expected_ks = to_sorted_tuples(exact.select(["feature_name", "ks_statistic"]))
    assert_rows_equal(
        approx.select(["feature_name", "approx_ks_statistic"]),
        expected_ks,
        tolerance=0.007,
    )
    summary_stats = approx.drop_columns("approx_ks_statistic")
    assert_rows_equal(
        summary_stats,
        to_sorted_tuples(exact.select(summary_stats.column_names)),
        tolerance=1e-9,
    )
