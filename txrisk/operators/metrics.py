"""Evaluation metrics for model versions, derived from the label counts at each distinct score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import safe_divide
from txrisk.functions.risk import DEFAULT_THRESHOLD, validate_threshold
from txrisk.operators import curves
from txrisk.operators.curves import VERSION_KEY
from txrisk.schemas import CONFUSION_COUNTS, DECISION_RATIOS, LABEL

SELECTION_METRIC = "pr_auc"
METRIC_DECIMALS = 4
# Avoids division by zero in the threshold what-if F1 when precision and recall are both 0.
F1_EPSILON = 1e-9
SELECTABLE_THRESHOLDS = (
    "transform(sequence(1, 99), step -> CAST(step * 0.01 AS decimal(3,2)))"
)


def _confusion_counts(threshold: float) -> list[Column]:
    is_flagged = f"score >= {validate_threshold(threshold)}"
    count_exprs = {
        "total_predictions": "positives + negatives",
        "positives": "positives",
        "true_positives": f"if({is_flagged}, positives, 0)",
        "false_positives": f"if({is_flagged}, negatives, 0)",
        "true_negatives": f"if({is_flagged}, 0, negatives)",
        "false_negatives": f"if({is_flagged}, 0, positives)",
    }
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()]


def _class_metrics(
    tp: str = "true_positives", fp: str = "false_positives", fn: str = "false_negatives"
) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, F.expr(f"{tp} + {fp}")),
        "recall_score": safe_divide(tp, F.expr(f"{tp} + {fn}")),
        "f1_score": safe_divide(F.expr(f"2 * {tp}"), F.expr(f"2 * {tp} + {fp} + {fn}")),
    }


def compute_confusion_metrics(
    counts_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per model version at ``threshold``."""
    return (
        counts_df.groupBy(*VERSION_KEY)
        .agg(*_confusion_counts(threshold))
        .withColumns(_class_metrics())
    )


def quality(
    points_df: DataFrame,
    keys: Sequence[str] = VERSION_KEY,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ROC AUC and average precision from operating points.

    The result also includes the metrics of :func:`compute_confusion_metrics`.
    """
    auc_metrics = [
        curves.roc_auc().alias("roc_auc"),
        curves.average_precision().alias("pr_auc"),
    ]
    summary_df = points_df.groupBy(*keys).agg(
        *auc_metrics, *_confusion_counts(threshold)
    )
    return summary_df.withColumns(_class_metrics())


def with_best_model_flag(
    versions_df: DataFrame, tie_break: Column | str = "model_version"
) -> DataFrame:
    """Flag the version with the highest rounded average precision. Expects one row per version."""
    rounded_metric = F.round(SELECTION_METRIC, METRIC_DECIMALS)
    rank = F.row_number().over(
        Window.orderBy(rounded_metric.desc_nulls_last(), tie_break)
    )
    return versions_df.withColumn("is_best", (rank == 1) & rounded_metric.isNotNull())


def build_classification_report_rows() -> Column:
    """Build an array of the five classification report rows from a row of confusion counts."""
    metrics_by_class = {
        "legitimate": _class_metrics(
            "true_negatives", "false_negatives", "false_positives"
        ),
        "laundering": _class_metrics(),
    }
    total = F.col("total_predictions")
    positives = F.col("positives")

    def build_row(name: str, scores: dict[str, Column], support: Column) -> Column:
        score_cols = (score.alias(metric) for metric, score in scores.items())
        return F.struct(
            F.lit(name).alias("report_line"), *score_cols, support.alias("support")
        )

    def average_metrics(laundering_weight: Column) -> dict[str, Column]:
        return {
            metric: metrics_by_class["legitimate"][metric] * (1 - laundering_weight)
            + metrics_by_class["laundering"][metric] * laundering_weight
            for metric in DECISION_RATIOS
        }

    accuracy = F.expr("true_positives + true_negatives") / total
    return F.array(
        build_row("legitimate", metrics_by_class["legitimate"], total - positives),
        build_row("laundering", metrics_by_class["laundering"], positives),
        build_row("accuracy", dict.fromkeys(DECISION_RATIOS, accuracy), total),
        build_row("macro_avg", average_metrics(F.lit(0.5)), total),
        build_row("weighted_avg", average_metrics(positives / total), total),
    )


def classification_report(
    counts_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build the classification report for each model version.

    Includes per-class precision, recall, F1 and support, accuracy, and macro and weighted averages.
    """
    return compute_confusion_metrics(counts_df, threshold).select(
        *VERSION_KEY, F.inline(build_classification_report_rows())
    )


def _with_smoothed_f1(df: DataFrame) -> DataFrame:
    precision = F.col("precision_score")
    recall = F.col("recall_score")
    return df.withColumn(
        "f1_score", 2 * precision * recall / (precision + recall + F1_EPSILON)
    )


def sweep_thresholds(counts_df: DataFrame) -> DataFrame:
    """Compute alert counts, precision, recall and F1 for logged scores at thresholds 0.01 to 0.99.

    Scores are pre-aggregated into 0.01-wide buckets, so each threshold aggregates at most 101 rows.
    """
    buckets_df = counts_df.groupBy(
        *VERSION_KEY, F.expr("floor(score, 2) AS hundredth")
    ).agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
    sweep_df = (
        buckets_df.selectExpr("*", f"explode({SELECTABLE_THRESHOLDS}) AS threshold")
        .groupBy(*VERSION_KEY, "threshold")
        .agg(
            F.expr(
                "sum(if(hundredth >= threshold, positives + negatives, 0)) AS flagged"
            ),
            F.expr("sum(if(hundredth >= threshold, positives, 0)) AS true_positives"),
            F.sum("positives").alias("all_positives"),
        )
    )
    ratios = {
        "precision_score": safe_divide("true_positives", "flagged"),
        "recall_score": safe_divide("true_positives", "all_positives"),
    }
    return _with_smoothed_f1(sweep_df.withColumns(ratios)).drop("all_positives")


def find_nearest_thresholds(curves_df: DataFrame) -> DataFrame:
    """Find the nearest point on the downsampled PR curve for each threshold from 0.01 to 0.99.

    Ties go to the lower threshold.
    """
    pr_points_df = curves_df.filter("curve_name = 'pr' AND threshold IS NOT NULL")
    candidate = """struct(abs(threshold - requested_threshold) AS distance,
        threshold AS stored_threshold, y_value AS precision_score, x_value AS recall_score)"""
    nearest_df = (
        pr_points_df.selectExpr(
            "*", f"explode({SELECTABLE_THRESHOLDS}) AS requested_threshold"
        )
        .groupBy(*VERSION_KEY, "requested_threshold")
        .agg(F.expr(f"min({candidate}) AS point"))
    )
    return _with_smoothed_f1(
        nearest_df.select("*", "point.*").drop("point", "distance")
    )


def build_metrics_documents(
    points_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tie_break: Column | str = "model_version",
) -> DataFrame:
    """Build one nested row of dashboard metrics per model version from saved curve points."""

    def collect_curve(name: str, x_name: str, y_name: str) -> Column:
        sample = f"if(curve_name = '{name}', struct(sample_no, x_value, y_value, threshold), NULL)"
        samples = F.expr(f"sort_array(collect_list({sample}))")
        return F.struct(
            samples["x_value"].alias(x_name),
            samples["y_value"].alias(y_name),
            samples["threshold"].cast("array<double>").alias("thresholds"),
        ).alias(f"{name}_curve")

    version_curves = curves.downsample_curves(points_df).groupBy(*VERSION_KEY)
    version_curves = version_curves.agg(
        collect_curve("pr", "recall", "precision"), collect_curve("roc", "fpr", "tpr")
    )
    matrix = "array(array(true_negatives, false_positives), array(false_negatives, true_positives))"
    metrics = ["roc_auc", "pr_auc", *DECISION_RATIOS]
    versions_df = quality(points_df, threshold=threshold).join(
        version_curves, list(VERSION_KEY)
    )
    return with_best_model_flag(versions_df, tie_break).select(
        *VERSION_KEY,
        F.lit(float(threshold)).alias("threshold"),
        *(F.round(name, METRIC_DECIMALS).alias(name) for name in metrics),
        F.expr(f"{matrix} AS confusion_matrix"),
        build_classification_report_rows().alias("classification_report"),
        "pr_curve",
        "roc_curve",
        "is_best",
    )


def confusion_matrix_cells() -> dict[str, Column]:
    """Extract the four counts from a document's ``confusion_matrix``: [[TN, FP], [FN, TP]]."""
    indices = ["[1][1]", "[0][1]", "[0][0]", "[1][0]"]
    return {
        name: F.expr(f"confusion_matrix{index}")
        for name, index in zip(CONFUSION_COUNTS, indices)
    }


def compute_signal_rates(flagged_df: DataFrame) -> DataFrame:
    """Compute the laundering rate per signal count N, and precision and recall of ``count >= N``.

    Unlike the rest of this module, this takes transfers. Its unpartitioned windows cover only the
    seven possible signal counts.
    """
    counts_df = flagged_df.groupBy("suspicious_signal_count").agg(
        F.count("*").alias("transactions"),
        F.count(LABEL).alias("labelled_transactions"),
        F.count_if(LABEL).alias("laundering_transactions"),
    )
    cumulative_window = Window.orderBy(F.desc("suspicious_signal_count"))
    laundering = F.sum("laundering_transactions")
    labelled = F.sum("labelled_transactions")
    return counts_df.withColumns(
        {
            "laundering_rate": safe_divide(
                "laundering_transactions", "labelled_transactions"
            ),
            "rule_precision": safe_divide(
                laundering.over(cumulative_window), labelled.over(cumulative_window)
            ),
            "rule_recall": safe_divide(
                laundering.over(cumulative_window),
                laundering.over(Window.partitionBy()),
            ),
        }
    )
