"""DuckDB reference SQL for the scoring queries."""

from txrisk.queries.cleaning_sql import LATEST_ACCOUNTS, EXTENDED_SILVER
from txrisk.queries.features_sql import GOLD_FEATURES, gold_features
from txrisk.schemas import MODEL_FEATURES


def _risk_level_sql(probability: str) -> str:
    bands = (
        f"WHEN {probability} < 0.3 THEN 'LOW' WHEN {probability} < 0.6 THEN 'MEDIUM'"
    )
    return f"CASE {bands} WHEN {probability} >= 0.6 THEN 'HIGH' END AS risk_level"


def _probabilities_sql(features_query: str) -> str:
    """Return SQL that adds the stored model's probability ``p`` to ``features_query``."""

    def feature_term_sql(name: str) -> str:
        center = f"model['{name}'].center"
        scale = f"nullif(model['{name}'].spread, 0)"
        return f"model['{name}'].coefficient * ({name}::DOUBLE - {center}) / coalesce({scale}, 1)"

    log_odds = " + ".join(
        ["model['intercept'].coefficient", *map(feature_term_sql, MODEL_FEATURES)]
    )
    return f"""
SELECT *, 1 / (1 + exp(-({log_odds}))) AS p
FROM (SELECT *, (SELECT map_from_entries(list((feature_name, m))) FROM scoring_model m) AS model
      FROM ({features_query}))"""


def predictions(features_query: str) -> str:
    """Return SQL for the stored model's probability, prediction and risk level per input row."""
    return f"""
SELECT transaction_id, round(p, 6) AS fraud_probability, p >= 0.5 AS fraud_prediction,
       {_risk_level_sql("p")}
FROM ({_probabilities_sql(features_query)})"""


TRANSFER_PREDICTIONS = f"""
SELECT transaction_id, 'multi-model-v1' AS model_version, * EXCLUDE (transaction_id)
FROM ({predictions(GOLD_FEATURES)})
"""

NEW_TRANSFER_PREDICTIONS = f"""
WITH extended AS MATERIALIZED ({EXTENDED_SILVER})
SELECT raw_id, scored.* FROM ({predictions(gold_features("extended"))}) scored
JOIN extended USING (transaction_id) WHERE raw_id IS NOT NULL
"""

REQUEST_VALUES = f"""
WITH requests AS (
    SELECT DISTINCT request_id, threshold,
           CASE WHEN NOT json_valid(payload) OR regexp_matches(payload, ',\\s*}}\\s*$') THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload END AS body
    FROM score_requests
), stated AS (
    SELECT request_id, unnest(json_keys(body)) AS feature_name,
           unnest(json_extract(body, '$.*'))::VARCHAR AS token,
           generate_subscripts(json_keys(body), 1) AS place
    FROM requests
), numbers AS (
    SELECT request_id, feature_name, CASE token WHEN 'true' THEN 1 WHEN 'false' THEN 0
               ELSE try_cast(regexp_extract(token, '^"?([-+.0-9eE]+)"?$', 1) AS DOUBLE) END AS given
    FROM stated QUALIFY place = max(place) OVER (PARTITION BY request_id, feature_name)
)
SELECT request_id, threshold, body IS NOT NULL AS is_object, feature_name,
       if(isfinite(given), given, NULL) AS number
FROM (SELECT *, unnest({[*MODEL_FEATURES, "transaction_hour"]}) AS feature_name FROM requests)
LEFT JOIN numbers USING (request_id, feature_name)
"""

REQUEST_VALIDATION_RESULTS = f"""
WITH fields AS ({REQUEST_VALUES}), faults AS (
    SELECT request_id, CASE WHEN NOT is_object THEN 'payload' WHEN NOT coalesce(CASE
        WHEN starts_with(feature_name, 'is_') OR feature_name = 'currency_mismatch'
            THEN number IN (0, 1)
        WHEN feature_name IN ('day_of_week', 'suspicious_signal_count')
            THEN number IN (0, 1, 2, 3, 4, 5, 6)
        WHEN feature_name = 'transaction_hour' THEN number BETWEEN 0 AND 23 AND number % 1 = 0
        WHEN feature_name IN ('from_account_total_transactions', 'from_unique_counterparties',
                              'txns_same_day') THEN number >= 0 AND number % 1 = 0
        WHEN ends_with(feature_name, '_pct') OR feature_name = 'amount_percentile'
            THEN number BETWEEN 0 AND 100
        WHEN feature_name IN ('from_account_total_volume', 'from_out_degree', 'to_in_degree',
                              'pagerank_ratio') THEN number >= 0
        ELSE number IS NOT NULL END, false) THEN feature_name END AS fault
    FROM fields
    UNION SELECT request_id, 'threshold' FROM fields WHERE threshold < 0 OR threshold > 1
)
SELECT request_id, count(fault) = 0 AS is_valid,
       coalesce(string_agg(fault, ',' ORDER BY fault), '') AS broken_fields
FROM faults GROUP BY request_id
"""

VALID_REQUEST_VALUES = f"""
SELECT * FROM ({REQUEST_VALUES}) JOIN ({REQUEST_VALIDATION_RESULTS}) USING (request_id) WHERE is_valid
"""

_FEATURE_PIVOT_COLUMNS = ", ".join(
    f"max(number) FILTER (feature_name = '{name}') AS {name}" for name in MODEL_FEATURES
)
REQUEST_VECTORS = f"""
SELECT request_id, {_FEATURE_PIVOT_COLUMNS}, (count(*) - count(number))::INT AS null_features
FROM ({REQUEST_VALUES}) WHERE feature_name <> 'transaction_hour' GROUP BY request_id
"""

RESPONSES = f"""
SELECT request_id, p IS NOT NULL AS accepted, round(p, 4) AS fraud_probability,
       p >= coalesce(asked.threshold, 0.5) AS is_laundering,
       if(accepted, coalesce(asked.threshold, 0.5), NULL) AS threshold, {_risk_level_sql("p")},
       if(accepted, 'multi-model-v1', NULL) AS model_version
FROM (SELECT DISTINCT request_id, threshold FROM score_requests) asked
LEFT JOIN (SELECT request_id, p FROM ({_probabilities_sql(REQUEST_VECTORS)})
           JOIN ({REQUEST_VALIDATION_RESULTS}) USING (request_id) WHERE is_valid) USING (request_id)
"""

SCORED_TRANSFERS = """
SELECT * FROM prediction_log JOIN processed_transactions USING (transaction_id)
WHERE model_version IS NOT NULL AND fraud_probability BETWEEN 0 AND 1
QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY model_version, transaction_id)
"""

LATEST_PREDICTIONS = f"""
SELECT model_version, transaction_id, prediction_id, fraud_probability,
       fraud_probability >= 0.5 AS fraud_prediction, {_risk_level_sql("fraud_probability")},
       prediction_timestamp
FROM ({SCORED_TRANSFERS})
"""

ORPHAN_PREDICTIONS = """
SELECT prediction_id, transaction_id, model_version, fraud_probability,
       if(transaction_id IS NULL, 'missing_id', 'unknown_id') AS reason
FROM prediction_log ANTI JOIN processed_transactions USING (transaction_id)
"""

RISK_BANDS = f"""
SELECT model_version, {_risk_level_sql("fraud_probability")}, count(*) AS transactions,
       sum(amount_usd) AS volume_usd, count(*) FILTER (fraud_probability >= 0.5) AS alerts,
       count(*) FILTER (is_laundering) AS laundering_transactions,
       avg(fraud_probability) AS mean_probability,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS band_share
FROM ({SCORED_TRANSFERS}) GROUP BY 1, 2
"""

REVIEW_QUEUE = f"""
SELECT model_version, (row_number() OVER (
           PARTITION BY model_version ORDER BY fraud_probability DESC, transaction_id))::INT
           AS risk_rank,
       transaction_id, fraud_probability, {_risk_level_sql("fraud_probability")}, transaction_date,
       from_account, to_account, amount_usd, entity_id, entity_name
FROM ({SCORED_TRANSFERS}) LEFT JOIN ({LATEST_ACCOUNTS}) ON account_id = from_account
QUALIFY risk_rank <= 100
"""

ENTITY_EXPOSURE = f"""
WITH worst AS (
    SELECT transaction_id, max(fraud_probability) AS score FROM ({SCORED_TRANSFERS}) GROUP BY 1
)
SELECT entity_id, count(DISTINCT account_id) AS accounts, count(transaction_id) AS transactions,
       coalesce(sum(amount_usd), 0) AS volume_usd, count(score) AS scored_transactions,
       count(*) FILTER (score >= 0.6) AS high_risk_transactions,
       coalesce(sum(amount_usd) FILTER (score >= 0.6), 0) AS high_risk_usd,
       max(score) AS max_probability
FROM ({LATEST_ACCOUNTS}) LEFT JOIN processed_transactions ON from_account = account_id
LEFT JOIN worst USING (transaction_id)
WHERE entity_id IS NOT NULL GROUP BY entity_id
"""
