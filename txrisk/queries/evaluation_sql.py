"""DuckDB reference SQL for the evaluation and drift queries."""

from txrisk.queries.features_sql import FLAGGED_TRANSFERS, GOLD_FEATURES
from txrisk.queries.scoring_sql import SCORED_TRANSFERS, VALID_REQUEST_VALUES
from txrisk.schemas import MODEL_FEATURES

LABELLED_SCORES = f"""
SELECT model_version, transaction_date AS evaluation_date, fraud_probability AS score,
       is_laundering AS label
FROM ({SCORED_TRANSFERS}) WHERE is_laundering IS NOT NULL
"""
_THRESHOLD_GRID = (
    "unnest(list_transform(range(1, 100), lambda step: (step * 0.01)::DECIMAL(3, 2)))"
)
_SMOOTHED_F1 = (
    "2 * precision_score * recall_score / (precision_score + recall_score + 1e-9)"
)


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _quality_metrics_sql(keys: str) -> str:
    """Build SQL for classification metrics grouped by ``keys``, using the rank-sum ROC AUC."""
    return f"""
SELECT {keys}, count(*) AS total_predictions, count(*) FILTER (label) AS positives,
       (sum(mean_rank) FILTER (label) - positives * (positives + 1) / 2)
           / nullif(positives * (total_predictions - positives), 0) AS roc_auc,
       if(roc_auc IS NULL, NULL, avg(hit_rate) FILTER (label)) AS pr_auc,
       count(*) FILTER (label AND score >= 0.5) AS true_positives,
       count(*) FILTER (NOT label AND score >= 0.5) AS false_positives,
       count(*) FILTER (NOT label AND score < 0.5) AS true_negatives,
       count(*) FILTER (label AND score < 0.5) AS false_negatives,
       {_safe_divide_sql("true_positives", "true_positives + false_positives")} AS precision_score,
       {_safe_divide_sql("true_positives", "positives")} AS recall_score,
       {_safe_divide_sql("2 * true_positives", "true_positives + false_positives + positives")} AS f1_score
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
             avg(label::INT) OVER (PARTITION BY {keys} ORDER BY score DESC) AS hit_rate
      FROM ({LABELLED_SCORES}) WINDOW rising AS (PARTITION BY {keys} ORDER BY score))
GROUP BY {keys}"""


_RANKED_VERSIONS = f"""
SELECT *, pr_auc IS NOT NULL
    AND row_number() OVER (ORDER BY round(pr_auc, 4) DESC NULLS LAST, model_version) = 1 AS is_best
FROM ({_quality_metrics_sql("model_version")})
"""

CONFUSION_METRICS = (
    f"SELECT * EXCLUDE (positives, roc_auc, pr_auc, is_best) FROM ({_RANKED_VERSIONS})"
)

LEADERBOARD = f"""
SELECT model_version, total_predictions, positives, roc_auc, pr_auc, is_best
FROM ({_RANKED_VERSIONS})
"""

DAILY_QUALITY = f"""
SELECT model_version, evaluation_date, total_predictions, roc_auc, precision_score, recall_score,
       f1_score, true_positives, false_positives, true_negatives, false_negatives
FROM ({_quality_metrics_sql("model_version, evaluation_date")})
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_version, if(class, 'laundering', 'legitimate') AS report_line,
           coalesce(avg((label = class)::INT) FILTER ((score >= 0.5) = class), 0) AS p,
           coalesce(avg(((score >= 0.5) = class)::INT) FILTER (label = class), 0) AS r,
           {_safe_divide_sql("2 * p * r", "p + r")} AS f, count(*) FILTER (label = class) AS n
    FROM (SELECT *, unnest([true, false]) AS class FROM ({LABELLED_SCORES})) GROUP BY 1, 2
), accuracy AS (
    SELECT model_version, avg(((score >= 0.5) = label)::INT) AS correct, count(*) AS n
    FROM ({LABELLED_SCORES}) GROUP BY 1
)
SELECT model_version, report_line, p AS precision_score, r AS recall_score, f AS f1_score,
       n AS support
FROM classes
UNION ALL SELECT model_version, 'accuracy', correct, correct, correct, n FROM accuracy
UNION ALL SELECT model_version, 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM classes GROUP BY 1
UNION ALL SELECT model_version, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n),
                 sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY 1
"""

_OPERATING_POINTS = f"""
SELECT DISTINCT model_version, score AS threshold,
       count(*) FILTER (label) OVER falling AS tp, count(*) FILTER (NOT label) OVER falling AS fp
FROM ({LABELLED_SCORES}) WINDOW falling AS (PARTITION BY model_version ORDER BY score DESC)
"""

PRECISION_RECALL_CURVE = f"""
WITH points AS (
    SELECT model_version, threshold, tp / (tp + fp) AS precision_score,
           coalesce(tp / nullif(max(tp) OVER (PARTITION BY model_version), 0), 1) AS recall_score
    FROM ({_OPERATING_POINTS})
    UNION ALL SELECT DISTINCT model_version, NULL, 1, 0 FROM ({_OPERATING_POINTS})
)
SELECT model_version,
       row_number() OVER (PARTITION BY model_version ORDER BY threshold NULLS LAST) - 1 AS point_no,
       threshold, precision_score, recall_score
FROM points
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT * FROM ({_OPERATING_POINTS}) WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)
    QUALIFY coalesce(lag(tp) OVER w + lead(tp) OVER w <> 2 * tp
                     OR lag(fp) OVER w + lead(fp) OVER w <> 2 * fp, true)
    UNION ALL SELECT DISTINCT model_version, NULL, 0, 0 FROM ({_OPERATING_POINTS})
)
SELECT model_version, row_number() OVER (
           PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, fp AS false_positives, tp AS true_positives,
       fp / nullif(max(fp) OVER (PARTITION BY model_version), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model_version), 0) AS tpr
FROM points
"""

DOWNSAMPLED_CURVES = f"""
WITH curves AS (
    SELECT model_version, 'pr' AS curve_name, point_no, threshold, recall_score AS x_value,
           precision_score AS y_value
    FROM ({PRECISION_RECALL_CURVE})
    UNION ALL SELECT model_version, 'roc', point_no, threshold, fpr, tpr FROM ({ROC_CURVE})
), wanted AS (
    SELECT DISTINCT model_version, curve_name, round(step * last_no / 199)::BIGINT AS point_no
    FROM (SELECT *, unnest(range(200)) AS step
          FROM (SELECT model_version, curve_name, max(point_no) AS last_no
                FROM curves GROUP BY ALL))
)
SELECT model_version, curve_name,
       (row_number() OVER (PARTITION BY model_version, curve_name ORDER BY point_no) - 1)::INT
           AS sample_no,
       point_no, threshold, x_value, y_value
FROM curves JOIN wanted USING (model_version, curve_name, point_no)
"""

THRESHOLD_SWEEP = f"""
SELECT model_version, threshold, count(*) FILTER (score >= threshold) AS flagged,
       count(*) FILTER (score >= threshold AND label) AS true_positives,
       {_safe_divide_sql("true_positives", "flagged")} AS precision_score,
       {_safe_divide_sql("true_positives", "count(*) FILTER (label)")} AS recall_score,
       {_SMOOTHED_F1} AS f1_score
FROM (SELECT *, {_THRESHOLD_GRID} AS threshold FROM ({LABELLED_SCORES})) GROUP BY 1, 2
"""

NEAREST_THRESHOLDS = f"""
SELECT model_version, requested_threshold, threshold AS stored_threshold,
       y_value AS precision_score, x_value AS recall_score, {_SMOOTHED_F1} AS f1_score
FROM (SELECT *, {_THRESHOLD_GRID} AS requested_threshold FROM ({DOWNSAMPLED_CURVES})
      WHERE curve_name = 'pr' AND threshold IS NOT NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY model_version, requested_threshold
                               ORDER BY abs(threshold - requested_threshold), threshold)
"""

DOCUMENT_SUMMARIES = f"""
SELECT model_version, round(COLUMNS(['roc_auc', 'pr_auc']), 4),
       round(COLUMNS(['precision_score', 'recall_score', 'f1_score']), 4),
       true_positives, false_positives, true_negatives, false_negatives,
       pr_points, roc_points, is_best
FROM ({_RANKED_VERSIONS})
JOIN (SELECT model_version, count_if(curve_name = 'pr')::INT AS pr_points,
             count_if(curve_name = 'roc')::INT AS roc_points
      FROM ({DOWNSAMPLED_CURVES}) GROUP BY 1) USING (model_version)
"""


def _ks_tests_sql(samples_sql: str, key: str) -> str:
    """Build KS test SQL for ``number`` by ``key`` and ``evaluation_date`` (null for baseline)."""
    return f"""
WITH samples AS MATERIALIZED ({samples_sql}), paired AS (
    SELECT {key}, evaluation_date, number, true AS is_current FROM samples
    WHERE evaluation_date IS NOT NULL
    UNION ALL
    SELECT {key}, periods.evaluation_date, number, false FROM samples
    JOIN (SELECT DISTINCT {key}, evaluation_date FROM samples) periods USING ({key})
    WHERE samples.evaluation_date IS NULL AND periods.evaluation_date IS NOT NULL
), gaps AS (
    SELECT *, sum(is_current::INT) OVER rising / sum(is_current::INT) OVER pair
        - sum(1 - is_current::INT) OVER rising / sum(1 - is_current::INT) OVER pair AS gap
    FROM paired WINDOW pair AS (PARTITION BY {key}, evaluation_date),
                       rising AS (PARTITION BY {key}, evaluation_date ORDER BY number)
), tests AS (
    SELECT {key}, evaluation_date, count(*) FILTER (NOT is_current) AS n,
           count(*) FILTER (is_current) AS m, max(abs(gap)) AS d,
           avg(number) FILTER (NOT is_current) AS reference_mean,
           avg(number) FILTER (is_current) AS current_mean
    FROM gaps GROUP BY 1, 2 HAVING n > 0
)
SELECT {key}, evaluation_date, n AS reference_rows, m AS current_rows, d AS ks_statistic,
       if(d * d * n * m / (n + m) < 1e-5, 1, 2 * list_sum(list_transform(range(1, 2000),
           lambda k: pow(-1, k - 1) * exp(-2 * k * k * d * d * n * m / (n + m))))) AS p_value,
       p_value < 0.05 AS drift_detected, reference_mean, current_mean
FROM tests"""


def _unpivot_features_sql(source_sql: str, feature_cols: str, date_expr: str) -> str:
    cast_exprs = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in feature_cols.split(",")
    )
    return f"""
UNPIVOT (SELECT {date_expr} AS evaluation_date, {cast_exprs} FROM ({source_sql}))
ON {feature_cols} INTO NAME feature_name VALUE number"""


_SHARED_FEATURES = """amount_usd, day_of_week, is_cross_border, currency_mismatch,
    hours_since_last_txn, txns_same_day"""
_DAY_NO = "(transaction_date - min(transaction_date) OVER ())::INT"
_WEEK_END = (
    f"if({_DAY_NO} < 28, NULL, min(transaction_date) OVER () + {_DAY_NO} // 7 * 7 + 6)"
)

WEEKLY_FEATURE_DRIFT = _ks_tests_sql(
    _unpivot_features_sql(
        FLAGGED_TRANSFERS, f"{_SHARED_FEATURES}, transaction_hour", _WEEK_END
    ),
    "feature_name",
)

_DATED_SCORES = f"""
SELECT model_version, fraud_probability::DOUBLE AS number,
       if(transaction_date - min(transaction_date) OVER (PARTITION BY model_version) < 7,
          NULL, transaction_date) AS evaluation_date
FROM ({SCORED_TRANSFERS})
"""
DAILY_SCORE_DRIFT = _ks_tests_sql(_DATED_SCORES, "model_version")

_REQUEST_FEATURES = f"{_SHARED_FEATURES}, is_unusual_hour, suspicious_signal_count"
_TRAINING_AND_REQUEST_VALUES = f"""
SELECT * FROM ({_unpivot_features_sql(FLAGGED_TRANSFERS, _REQUEST_FEATURES, "NULL::DATE")})
UNION ALL SELECT 'infinity'::DATE, feature_name, number FROM ({VALID_REQUEST_VALUES})
"""
REQUEST_DRIFT = f"""
SELECT * EXCLUDE (evaluation_date) FROM ({_ks_tests_sql(_TRAINING_AND_REQUEST_VALUES, "feature_name")})
"""

_LAST_DATE = "max(transaction_date) OVER ()"
_LAST_WEEK = f"if({_LAST_DATE} - transaction_date < 7, {_LAST_DATE}, NULL)"
_DATED_GOLD = f"""
SELECT gold.*, transaction_date FROM ({GOLD_FEATURES}) gold
JOIN processed_transactions USING (transaction_id)
"""
EXACT_GOLD_DRIFT = _ks_tests_sql(
    _unpivot_features_sql(_DATED_GOLD, ", ".join(MODEL_FEATURES), _LAST_WEEK),
    "feature_name",
)
