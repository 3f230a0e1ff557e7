"""Tests for metrics and drift detection against hand-computed expected values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_silver_df
from txrisk.operators import curves, drift, metrics
from txrisk.runtime import checkpoint, create_metadata_df

DAY = date(2024, 1, 1)
SCORED_SCHEMA = {
    "model_version": "string",
    "fraud_probability": "decimal(7,6)",
    "is_laundering": "boolean",
    "transaction_date": "date",
}
# For the samples [1, 2, 3, 4] and [3, 5], the KS statistic is 0.5, reached at 2 and at 4.
# With an effective sample size of 4/3, the Kolmogorov series has the terms exp(-2 k^2 / 3).
EXPECTED_KS_P_VALUE = 2 * sum(
    (-1) ** (k - 1) * math.exp(-2 * k * k / 3) for k in range(1, 20)
)


def make_scored_df(spark, rows):
    return create_metadata_df(
        spark, [dict(zip(SCORED_SCHEMA, ("v", *row))) for row in rows], SCORED_SCHEMA
    )


@pytest.fixture
def counts(spark):
    """Return label counts by score: laundering at 0.29, 0.6 and 0.9; legitimate at 0.1 and 0.5."""
    labels = {"0.1": False, "0.29": True, "0.5": False, "0.6": True, "0.9": True}
    return curves.count_labels_by_score(
        make_scored_df(spark, zip(map(Decimal, labels), labels.values()))
    )


def test_classification_report(counts):
    assert_rows_equal(
        metrics.classification_report(counts).drop("model_version"),
        [
            ("legitimate", 1 / 2, 1 / 2, 1 / 2, 2),
            ("laundering", 2 / 3, 2 / 3, 2 / 3, 3),
            ("accuracy", 3 / 5, 3 / 5, 3 / 5, 5),
            ("macro_avg", 7 / 12, 7 / 12, 7 / 12, 5),
            ("weighted_avg", 3 / 5, 3 / 5, 3 / 5, 5),
        ],
    )


def test_threshold_sweep_flags_score_equal_to_threshold(counts):
    sweep_df = metrics.sweep_thresholds(counts).filter(
        "threshold IN (0.29, 0.3, 0.51, 0.91)"
    )
    expected = [
        (Decimal("0.29"), 4, 3, 3 / 4, 1, 6 / 7),
        (Decimal("0.3"), 3, 2, 2 / 3, 2 / 3, 2 / 3),
        (Decimal("0.51"), 2, 2, 1, 2 / 3, 4 / 5),
        (Decimal("0.91"), 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(sweep_df.drop("model_version"), expected, tolerance=1e-8)


def test_nearest_threshold_tie_resolves_to_lower_value(counts):
    curves_df = curves.downsample_curves(
        checkpoint(curves.compute_curve_points(counts))
    )
    nearest_df = metrics.find_nearest_thresholds(curves_df).filter(
        "requested_threshold IN (0.55, 0.99)"
    )
    expected = [
        (Decimal("0.55"), Decimal("0.5"), 2 / 3, 2 / 3, 2 / 3),
        (Decimal("0.99"), Decimal("0.9"), 1, 1 / 3, 1 / 2),
    ]
    assert_rows_equal(nearest_df.drop("model_version"), expected, tolerance=1e-8)


def test_weekly_feature_drift(spark):
    dates = [DAY + timedelta(days) for days in (0, 1, 2, 27, 28, 34)]
    transfers_df = make_silver_df(
        spark, amount_usd=[1, 2, 3, 4, 3, 5], transaction_date=dates
    )
    drift_df = drift.detect_weekly_feature_drift(transfers_df).filter(
        "feature_name = 'amount_usd'"
    )
    assert_rows_equal(
        drift_df,
        [("amount_usd", dates[-1], 4, 2, 0.5, EXPECTED_KS_P_VALUE, False, 2.5, 4)],
    )


def test_daily_score_drift(spark):
    tenths_and_days = [(1, 0), (2, 0), (3, 1), (4, 6), (3, 7), (5, 7)]
    rows = [
        (Decimal(tenths) / 10, None, DAY + timedelta(days))
        for tenths, days in tenths_and_days
    ]
    expected = (
        "v",
        DAY + timedelta(7),
        4,
        2,
        0.5,
        EXPECTED_KS_P_VALUE,
        False,
        0.25,
        0.4,
    )
    assert_rows_equal(
        drift.detect_daily_score_drift(make_scored_df(spark, rows)), [expected]
    )


def test_request_drift(spark):
    def make_features_df(*values):
        rows = [dict.fromkeys(drift.REQUEST_FEATURES, value) for value in values]
        return create_metadata_df(
            spark, rows, dict.fromkeys(drift.REQUEST_FEATURES, "int")
        )

    expected = [
        (name, 4, 2, 0.5, EXPECTED_KS_P_VALUE, False, 2.5, 4)
        for name in drift.REQUEST_FEATURES
    ]
    assert_rows_equal(
        drift.detect_request_drift(
            make_features_df(1, 2, 3, 4), make_features_df(3, 5)
        ),
        expected,
    )
