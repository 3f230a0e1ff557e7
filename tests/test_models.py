"""Tests for data splits, the three classifiers with full hyperparameters, and training outputs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples, assert_rows_equal, make_silver_df
from txrisk.models import classifiers, validation
from txrisk.queries.features import create_gold_warehouse
from txrisk.schemas import LABEL, MODEL_FEATURES
from txrisk.sources.extracts import read_extract


def pairwise_roc_auc(scored_df):
    """Compute ROC AUC as the fraction of laundering/legitimate pairs ranked correctly."""
    pdf = scored_df.select(LABEL, "fraud_probability").toArrow().to_pandas()
    scores = pdf.fraud_probability.to_numpy()
    labels = pdf[LABEL].to_numpy()
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(scope="module")
def with_gold(spark, medium_dir):
    return create_gold_warehouse(spark, medium_dir)


def test_early_stopping_respects_patience_and_keeps_earliest_best_round():
    losses = [5, 4, 6, 4, 3, 3, 7, 8, 1]
    assert classifiers.get_best_rounds(losses) == [1, 2, 2, 2, 5, 5, 5, 5, 9]
    assert [
        classifiers.find_early_stopping_round(losses, patience)
        for patience in (1, 3, 4)
    ] == [3, 8, None]


def test_constant_feature_has_zero_coefficient(spark):
    df = make_silver_df(spark, is_laundering=[True, False] * 5, amount_usd=["0.1"] * 10)
    training = classifiers.TrainingSet.of(df, ["amount_usd"])
    assert classifiers.LOGISTIC_REGRESSION.fit_table(training).terms == {
        "amount_usd": (0.1, 1, 0)
    }


def test_cross_validation_tests_every_row_once(with_gold):
    labelled_count = with_gold.gold.read().dropna(subset=[LABEL]).count()
    folds = validation.cross_validate(with_gold.gold.read()).collect()
    assert len(folds) == 5 and sum(fold.test_rows for fold in folds) == labelled_count
    assert all(fold.train_rows + fold.test_rows == labelled_count for fold in folds)
    assert all(fold.roc_auc >= 0.8 for fold in folds)


def test_backtest_does_not_leak_test_labels(spark, small_dir):
    transfers_df = read_extract(spark, small_dir, "processed_transactions")
    last_day = transfers_df.agg(F.max("transaction_date")).first()[0]
    in_test_period = F.datediff(F.lit(last_day), "transaction_date") < 14
    estimator = classifiers.RANDOM_FOREST.tuned(numTrees=3)
    baseline_df, flipped_df = (
        validation.backtest(df, estimator).select("transaction_id", "fraud_probability")
        for df in (
            transfers_df,
            transfers_df.withColumn(LABEL, F.col(LABEL) != in_test_period),
        )
    )
    assert_rows_equal(flipped_df, to_sorted_tuples(baseline_df))
