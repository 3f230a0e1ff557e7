"""Tests for the stored logistic model, score tables and the reports generated from them."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, column
from txrisk.errors import InvalidInputError
from txrisk.functions.risk import decision
from txrisk.models.linear import LinearModel, Term
from txrisk.operators import curves, metrics, scores
from txrisk.queries import evaluation_sql
from txrisk.runtime import checkpoint, create_metadata_df
from txrisk.schemas import SCORE_REQUESTS, SCORE_RESPONSES


def read_strict_json(folder):
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    texts = [path.read_text() for path in sorted(Path(folder).rglob("*.json"))]
    return [json.loads(text, parse_constant=reject_constant) for text in texts]


def test_risk_levels_and_predictions_use_unrounded_probability(spark):
    probs = [0.2999999, 0.3, 0.4999999, 0.5, 0.5999999, 0.6]
    df = spark.createDataFrame(
        enumerate(probs), "transaction_id int, fraud_probability double"
    )
    result_df = df.withColumns(decision())
    assert column(result_df, "risk_level") == ["LOW", *["MEDIUM"] * 4, "HIGH"]
    assert column(result_df, "fraud_prediction") == [False] * 3 + [True] * 3
    assert column(result_df, "fraud_probability") == [0.3, 0.3, 0.5, 0.5, 0.6, 0.6]


@pytest.mark.parametrize("threshold", [-0.1, 1.1, float("nan")])
def test_decision_rejects_invalid_threshold(spark, threshold):
    with pytest.raises(InvalidInputError):
        decision(threshold)


def test_extreme_terms_of_opposite_sign_yield_valid_probability(spark):
    model = LinearModel(0.0, {"a": Term(0.0, 1e-6, 2.0), "b": Term(0.0, 1e-6, -1.0)})
    df = spark.createDataFrame([(1e308, 1e308), (-1e308, -1e308)], "a double, b double")
    assert_rows_equal(model.score(df).select("fraud_probability"), [(0.0,), (1.0,)])


def test_invalid_model_or_missing_feature_raises_descriptive_error(spark, odd):
    model_df = odd("scoring_model")
    with pytest.raises(InvalidInputError, match="lacks hour_sin"):
        LinearModel.from_table(model_df.filter("feature_name <> 'hour_sin'"))
    with pytest.raises(InvalidInputError, match="twice"):
        LinearModel.from_table(model_df.union(model_df))
    with pytest.raises(InvalidInputError, match="features amount_usd"):
        LinearModel.from_table(model_df).score(spark.range(1))


def test_confusion_metrics_handle_extreme_class_imbalance(spark):
    schema = {"model_version": "string", "score": "decimal(7,6)"}
    schema |= {"positives": "bigint", "negatives": "bigint"}
    counts = [("v", Decimal("0.5"), 30, 2970), ("v", Decimal("0.499999"), 10, 10**12)]
    df = create_metadata_df(spark, [dict(zip(schema, row)) for row in counts], schema)
    result_df = metrics.compute_confusion_metrics(df).select(
        "precision_score", "recall_score", "f1_score"
    )
    assert_rows_equal(result_df, [(0.01, 0.75, 60 / 3040)])


@pytest.mark.usefixtures("as_if_large")
def test_sliced_curves_of_unrounded_scores_match_reference_sql(odd, odd_dir):
    labelled_df = scores.get_labelled_scores(
        odd("prediction_log"), odd("processed_transactions")
    )
    unrounded_df = labelled_df.withColumn(
        "fraud_probability", labelled_df.fraud_probability.cast("double")
    )
    points_df = checkpoint(
        curves.compute_curve_points(curves.count_labels_by_score(unrounded_df))
    )
    reference_sql = f"""SELECT * REPLACE (threshold::DOUBLE AS threshold)
        FROM ({evaluation_sql.DOWNSAMPLED_CURVES})"""
    assert_matches_sql(curves.downsample_curves(points_df), reference_sql, odd_dir)
