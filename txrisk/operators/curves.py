"""Exact precision-recall and ROC curves, computed from class counts at each distinct score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ordered import (
    OrderedGroups,
    count_all,
    count_before,
    max_before,
    sum_all,
    sum_before,
)
from txrisk.runtime import checkpoint_and_count
from txrisk.schemas import LABEL, LOGGED_SCORE_TYPE

VERSION_KEY = ("model_version",)
CURVE_POINTS = 200


def count_labels_by_score(
    labelled: DataFrame, keys: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Count laundering (``positives``) and legitimate (``negatives``) transfers per ``score``."""
    return labelled.groupBy(*keys, F.expr("fraud_probability AS score")).agg(
        F.count_if(LABEL).alias("positives"),
        F.count_if(~F.col(LABEL)).alias("negatives"),
    )


def _order_by_score(counts: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Order each group by score and define its cumulative and total counts.

    Logged scores have six decimal places, which caps a group at about a million rows. Other score
    types may need large groups split into slices.
    """
    if dict(counts.dtypes)["score"] == LOGGED_SCORE_TYPE:
        groups = OrderedGroups(counts, keys, ["score"])
    else:
        counts, total_rows = checkpoint_and_count(counts)
        groups = OrderedGroups(counts, keys, ["score"]).cut_counts(total_rows)
    return groups.extended(
        all_positives=sum_all("positives"),
        all_negatives=sum_all("negatives"),
        all_scores=count_all(),
        lower_positives=sum_before("positives"),
        lower_negatives=sum_before("negatives"),
        lower_scores=count_before(),
        next_lower=max_before(F.struct("score", "positives", "negatives")),
    )


def _with_flagged_counts(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*",
        "all_positives - lower_positives AS flagged_positives",
        "all_negatives - lower_negatives AS flagged_negatives",
    )


def compute_operating_points(
    counts: DataFrame, keys: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Add class totals and true and false positive counts, using each score as the threshold.

    Expects the output of :func:`count_labels_by_score`.
    """
    return _with_flagged_counts(_order_by_score(counts, keys).accumulate())


def roc_auc() -> Column:
    """Return an expression that aggregates operating points into ROC AUC.

    This is the probability that a positive scores higher than a negative, counting ties as half.
    """
    u_statistic = "sum(positives * (lower_negatives + negatives / 2))"
    return F.expr(f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))")


def average_precision() -> Column:
    """Return an expression that aggregates operating points into average precision.

    Unlike Spark ML's trapezoidal area, it does not interpolate. Null if either class is missing.
    """
    precision_sum = (
        "sum(positives * (flagged_positives / (flagged_positives + flagged_negatives)))"
    )
    return F.expr(
        f"if(sum(negatives) > 0, try_divide({precision_sum}, sum(positives)), NULL)"
    )


def compute_curve_points(counts: DataFrame) -> DataFrame:
    """Compute each model version's operating points and their positions on the ROC curve.

    A point is redundant on the ROC curve if the steps before and after it are equal.
    """
    same_step = (
        "next_lower.positives <=> positives AND next_lower.negatives <=> negatives"
    )
    on_roc = F.expr(f"int(lower_scores = all_scores - 1 OR NOT ({same_step}))")
    points = _order_by_score(counts, VERSION_KEY).accumulate(
        all_on_roc=sum_all(on_roc), lower_on_roc=sum_before(on_roc)
    )
    return _with_flagged_counts(points).withColumn("is_on_roc", on_roc == 1)


def compute_precision_recall_curve(points: DataFrame) -> DataFrame:
    """Return one point per distinct score, ascending, plus an endpoint at precision 1, recall 0."""
    curve = points.selectExpr(
        *VERSION_KEY,
        "lower_scores AS point_no",
        "score AS threshold",
        "flagged_positives / (flagged_positives + flagged_negatives) AS precision_score",
        "coalesce(try_divide(flagged_positives, all_positives), 1) AS recall_score",
        "all_scores AS last_point",
    )
    end_point = {"point_no": "last_point", "precision_score": "1", "recall_score": "0"}
    return _with_end_point(curve, "point_no = 0", end_point)


def roc_curve(points: DataFrame) -> DataFrame:
    """Return the origin and the non-redundant ROC points, numbered by descending score."""
    curve = points.filter("is_on_roc").selectExpr(
        *VERSION_KEY,
        "all_on_roc - lower_on_roc AS point_no",
        "score AS threshold",
        "flagged_negatives AS false_positives",
        "flagged_positives AS true_positives",
        "try_divide(flagged_negatives, all_negatives) AS fpr",
        "try_divide(flagged_positives, all_positives) AS tpr",
        "all_on_roc AS last_point",
    )
    zeroed_cols = ["point_no", "false_positives", "true_positives", "fpr", "tpr"]
    return _with_end_point(
        curve, "point_no = 1", {name: f"0 * {name}" for name in zeroed_cols}
    )


def _with_end_point(
    curves: DataFrame, row_condition: str, overrides: dict[str, str]
) -> DataFrame:
    """Add a null-threshold endpoint to each curve by copying the row matching ``row_condition``.

    The condition must match one row per curve. Using a union would recompute all points.
    """
    explode_expr = (
        f"explode(if({row_condition}, array(false, true), array(false))) AS is_end"
    )
    updated_cols = {
        name: F.expr(f"if(is_end, {value}, {name})")
        for name, value in {**overrides, "threshold": "NULL"}.items()
    }
    return curves.selectExpr("*", explode_expr).withColumns(updated_cols).drop("is_end")


def downsample_curves(points: DataFrame, max_points: int = CURVE_POINTS) -> DataFrame:
    """Downsample the PR and ROC curves of saved points to at most ``max_points`` points each.

    Samples are evenly spaced by index, include both endpoints and are not interpolated. Each row
    is kept if it is nearest to a sample position, checked independently with integer arithmetic.
    """

    def select_axes(curve: DataFrame, name: str, x_col: str, y_col: str) -> DataFrame:
        axes = [f"'{name}' AS curve_name", f"{x_col} AS x_value", f"{y_col} AS y_value"]
        return curve.selectExpr(
            *VERSION_KEY, "point_no", "last_point", "threshold", *axes
        )

    def divide_and_round(numerator: str, denominator: str) -> Column:
        return F.expr(f"(2 * {numerator} + {denominator}) div (2 * {denominator})")

    pr = select_axes(
        compute_precision_recall_curve(points), "pr", "recall_score", "precision_score"
    )
    roc = select_axes(roc_curve(points), "roc", "fpr", "tpr")
    last_sample = f"least(last_point, {max_points - 1})"
    return (
        pr.unionByName(roc)
        .withColumn(
            "sample_no",
            divide_and_round(f"point_no * {last_sample}", "last_point").cast("int"),
        )
        .filter(
            F.col("point_no") == divide_and_round("sample_no * last_point", last_sample)
        )
        .select(
            *VERSION_KEY,
            "curve_name",
            "sample_no",
            "point_no",
            "threshold",
            "x_value",
            "y_value",
        )
    )
