"""Approximate metrics from bounded-size sketches, for monitoring where exact ones cost too much.

Sketches are built from all rows, and each function documents its error bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.arrays import count_below
from txrisk.operators import amounts, curves
from txrisk.operators.skew import FIELD_BYTES, Lookup, total_bytes
from txrisk.runtime import checkpoint, measured
from txrisk.schemas import LABEL, MONEY_TYPE

COUNTERPARTY_SKETCH_BITS = 13
AMOUNT_SKETCH_SIZE = 8192
GRID_POINTS = 200
GRID_SKETCH_SIZE = 4096
SCORE_BINS = 4000
SCORE_CELLS = 1000


def approx_counterparties(transfers: DataFrame) -> DataFrame:
    """Estimate distinct receivers per sender with a theta sketch, independent of row order.

    The count is exact up to 8,192 receivers and has a standard error of 1.1% above that.
    """
    receiver_hash = F.when(F.col("to_account").isNotNull(), F.xxhash64("to_account"))
    sketch = F.theta_sketch_agg(receiver_hash, COUNTERPARTY_SKETCH_BITS)
    return transfers.groupBy("from_account").agg(
        F.count("*").alias("transactions"),
        F.theta_sketch_estimate(sketch).alias("approx_counterparties"),
    )


def approx_high_value_thresholds(transfers: DataFrame) -> DataFrame:
    """Estimate the 95th percentile amount per day and overall (null date) in a single scan.

    A KLL sketch over integer cents returns an observed amount, with a rank error below 0.04% at
    99% confidence. The daily sketches are merged for the overall estimate.
    """
    daily_sketches = transfers.groupBy("transaction_date").agg(
        F.expr(
            f"kll_sketch_agg_bigint(bigint(amount_usd * 100), {AMOUNT_SKETCH_SIZE}) AS sketch"
        )
    )
    merged = daily_sketches.rollup("transaction_date").agg(
        F.expr(f"kll_merge_agg_bigint(sketch, {AMOUNT_SKETCH_SIZE}) AS sketch")
    )
    threshold_cents = (
        f"kll_sketch_get_quantile_bigint(sketch, {amounts.HIGH_VALUE_SHARE}D)"
    )
    return merged.selectExpr(
        "transaction_date",
        "kll_sketch_get_n_bigint(sketch) AS transactions",
        f"CAST({threshold_cents} * 0.01 AS {MONEY_TYPE}) AS approx_threshold_usd",
    )


def _quantile_grid(column: str) -> Column:
    """Aggregate ``column`` into ``grid``, a sorted array of evenly spaced quantiles.

    The grid has a CDF error of at most 0.25%. The KLL sketch adds less than 0.1%, at about 99.9%
    confidence.
    """
    probabilities = [(i + 0.5) / GRID_POINTS for i in range(GRID_POINTS)]
    sketch = f"kll_sketch_agg_double(double({column}), {GRID_SKETCH_SIZE})"
    probabilities_sql = f"from_json('{probabilities}', 'array<double>')"
    return F.expr(
        f"kll_sketch_get_quantile_double({sketch}, {probabilities_sql}) AS grid"
    )


def approx_amount_percentiles(transfers: DataFrame) -> DataFrame:
    """Add each amount's percentile within its sender, using one method for senders of any size.

    Large senders are ranked in slices, each offset by the sizes of the preceding slices, so no
    task ranks an entire large sender. This needs one shuffle, as a per-sender sketch would, but is
    exact, so results do not depend on sampling or partitioning.
    """
    ranked = amounts.with_amount_percentile(amounts.order_by_amount(transfers))
    return ranked.withColumnRenamed("amount_percentile", "approx_percentile")


def _compute_score_bin_edges(labelled: DataFrame, num_bins: int) -> Lookup:
    """Compute laundering score quantiles per model version, indexed by ``cell`` for fast lookup."""
    probabilities = [i / (num_bins - 1) for i in range(num_bins)]
    quantiles = f"approx_percentile(score, from_json('{probabilities}', 'array<double>'), {10 * num_bins})"
    grids = (
        labelled.filter(LABEL)
        .groupBy(*curves.VERSION_KEY)
        .agg(F.array_distinct(F.expr(quantiles)).alias("grid"))
    )

    def get_cell_edges(cell: Column) -> Column:
        start, end = (
            count_below(F.col("grid"), num_bins, cell + offset) for offset in (0, 1)
        )
        edges = F.slice("grid", start + 1, end - start)
        return F.struct(
            cell.alias("cell"), start.alias("cuts_before"), edges.alias("cuts")
        )

    cells = F.inline(
        F.transform(F.sequence(F.lit(0), F.lit(SCORE_CELLS)), get_cell_edges)
    )
    edges_by_cell = grids.select(*curves.VERSION_KEY, cells)
    size_bytes = total_bytes(edges_by_cell) + FIELD_BYTES * F.zeroifnull(
        F.sum(F.size("cuts"))
    )
    lookup_df, metrics = measured(checkpoint, edges_by_cell, size=size_bytes)
    return Lookup(lookup_df, [*curves.VERSION_KEY, "cell"], metrics["size"])


def build_score_histogram(labelled: DataFrame, num_bins: int = SCORE_BINS) -> DataFrame:
    """Compute :func:`curves.count_labels_by_score` over at most ``2 * num_bins + 1`` score bins.

    Bin edges come from a sketch of the laundering scores, and scores are binned without a sort or
    a window. Each bin holds either one distinct score or at most about ``1 / num_bins`` of the
    positives, however skewed the scores are. The ROC AUC error is therefore below
    ``0.6 / num_bins``, and the average precision error is below that bound times the logarithm of
    the number of scores.
    """
    scaled_score = f"double(fraud_probability) * {SCORE_CELLS} AS score"
    scores = checkpoint(
        labelled.selectExpr(*curves.VERSION_KEY, LABEL, scaled_score, "transaction_id")
    )
    scores = scores.withColumn("cell", F.col("score").cast("int"))
    bin_offset = "aggregate(cuts, 0, (passed, cut) -> passed + int(cut < score) + int(cut <= score))"
    bin_index = F.expr(f"coalesce(2 * cuts_before + {bin_offset}, 0)")
    with_edges = _compute_score_bin_edges(scores, num_bins).attach(
        scores, "transaction_id"
    )
    return curves.count_labels_by_score(
        with_edges.withColumn("fraud_probability", bin_index)
    )


def approx_recent_drift(
    gold: DataFrame,
    features: Sequence[str],
    end_date: date | None,
    window_days: int = 7,
) -> DataFrame:
    """Estimate feature drift of the ``window_days`` ending on ``end_date`` against earlier days.

    The Kolmogorov-Smirnov statistic has an error of up to 0.007; counts and means are exact. One
    pass reduces the input to two quantile grids per feature, without shuffling the input rows.
    """
    evaluation_date = F.lit(end_date).cast("date")
    by_period = gold.groupBy(
        (F.datediff(evaluation_date, "transaction_date") < window_days).alias(
            "is_current"
        )
    )
    summaries = (
        F.struct(F.avg(name).alias("mean"), _quantile_grid(name)).alias(name)
        for name in features
    )
    grids = (
        by_period.agg(F.count("*").alias("size"), *summaries)
        .unpivot(["is_current", "size"], None, "feature_name", "summary")
        .select("feature_name", "is_current", "size", "summary.*")
    )
    cumulative_diff = F.sum(F.expr("if(is_current, 1, -1)")).over(
        Window.partitionBy("feature_name").orderBy("value")
    )
    points = grids.withColumn("value", F.explode("grid")).withColumn(
        "lead", cumulative_diff
    )
    results = points.groupBy("feature_name").agg(
        evaluation_date.alias("evaluation_date"),
        F.expr("max(size) FILTER (WHERE NOT is_current) AS reference_rows"),
        F.expr("max(size) FILTER (WHERE is_current) AS current_rows"),
        F.expr(f"max(abs(lead)) / {GRID_POINTS} AS approx_ks_statistic"),
        F.expr("max(mean) FILTER (WHERE NOT is_current) AS reference_mean"),
        F.expr("max(mean) FILTER (WHERE is_current) AS current_mean"),
    )
    return results.dropna(subset=["reference_rows", "current_rows"])
