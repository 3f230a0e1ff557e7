"""Evaluation metrics for model versions in the prediction log, plus feature and score drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import curves, drift, estimates, metrics, requests, scores
from txrisk.operators.features import gold_features, build_signal_features
from txrisk.plans import monitoring
from txrisk.runtime import checkpoint, create_scratch_dir
from txrisk.schemas import FEATURE_DRIFT, MODEL_FEATURES, PERFORMANCE_HISTORY
from txrisk.sources.extracts import read_extract
from txrisk.sources.warehouse import Warehouse

VERSION_COUNT_COLUMNS = ["model_version", "total_predictions", "positives"]


def read_log_and_transfers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the prediction log and silver transfers used by the score operators."""
    transfers_df = read_extract(spark, data_dir, "processed_transactions")
    return read_extract(spark, data_dir, "prediction_log"), transfers_df


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.count_labels_by_score(
        scores.get_labelled_scores(*read_log_and_transfers(spark, data_dir))
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix, precision, recall and F1 at a 0.5 threshold."""
    return metrics.compute_confusion_metrics(_load_score_counts(spark, data_dir)).drop(
        "positives"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, accuracy, and macro/weighted means by version."""
    return metrics.classification_report(_load_score_counts(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions by exact ROC AUC and average precision, and flag the best."""
    metrics_df = metrics.quality(
        curves.compute_operating_points(_load_score_counts(spark, data_dir))
    )
    return metrics.with_best_model_flag(
        metrics_df.select(*VERSION_COUNT_COLUMNS, "roc_auc", "pr_auc")
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's ROC AUC and average precision from a score histogram."""
    histogram_df = estimates.build_score_histogram(
        scores.get_labelled_scores(*read_log_and_transfers(spark, data_dir))
    )
    return metrics.quality(curves.compute_operating_points(histogram_df)).selectExpr(
        *VERSION_COUNT_COLUMNS, "roc_auc AS approx_roc_auc", "pr_auc AS approx_pr_auc"
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's full precision-recall curve, one point per distinct score."""
    points_df = curves.compute_operating_points(_load_score_counts(spark, data_dir))
    return curves.compute_precision_recall_curve(points_df).drop("last_point")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(
        curves.compute_curve_points(_load_score_counts(spark, data_dir))
    ).drop("last_point")


def downsampled_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each version's ROC and PR curves to at most 200 evenly spaced points for plots."""
    return curves.downsample_curves(
        checkpoint(curves.compute_curve_points(_load_score_counts(spark, data_dir)))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's alert count, precision, recall and F1 at thresholds 0.01 to 0.99."""
    return metrics.sweep_thresholds(_load_score_counts(spark, data_dir))


def nearest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest point on each version's downsampled PR curve for thresholds 0.01 to 0.99."""
    return metrics.find_nearest_thresholds(downsampled_curves(spark, data_dir))


def export_metrics_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-version metrics and the model comparison as JSON, and summarize the files."""
    output_dir = create_scratch_dir(spark, "documents")
    monitoring.export_metrics(
        scores.get_labelled_scores(*read_log_and_transfers(spark, data_dir)), output_dir
    )
    return monitoring.summarise_documents(spark, output_dir)


def model_performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the performance history table with daily metrics for each model version."""
    warehouse = Warehouse.temporary(spark)
    monitoring.update_performance_history(
        warehouse, *read_log_and_transfers(spark, data_dir)
    )
    return warehouse.performance_history.read().select(*PERFORMANCE_HISTORY)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the drift table by testing seven features weekly against the first four weeks."""
    warehouse = Warehouse.temporary(spark)
    transfers_df = read_extract(spark, data_dir, "processed_transactions")
    monitoring.update_feature_drift(warehouse, transfers_df)
    return warehouse.feature_drift.read().select(*FEATURE_DRIFT)


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily score drift against each version's first week. Labels are not required."""
    return drift.detect_daily_score_drift(
        scores.join_scores_to_transfers(*read_log_and_transfers(spark, data_dir))
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test eight features of valid scoring requests for drift from the silver training data."""
    training_df = build_signal_features(
        read_extract(spark, data_dir, "processed_transactions")
    )
    validated_df = requests.validate(read_extract(spark, data_dir, "score_requests"))
    return drift.detect_request_drift(training_df, validated_df.filter("is_valid"))


def approx_gold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all 33 model features for drift in the latest week by approximate KS statistic."""
    transfers_df = read_extract(spark, data_dir, "processed_transactions")
    max_date = transfers_df.agg(F.max("transaction_date")).first()[0]
    return estimates.approx_recent_drift(
        gold_features(transfers_df), list(MODEL_FEATURES), max_date
    )
