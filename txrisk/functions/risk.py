"""Map money-laundering probabilities to predictions and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError

DEFAULT_THRESHOLD = 0.5

# Minimum probabilities (inclusive) for the MEDIUM and HIGH risk levels.
MEDIUM_RISK = 0.3
HIGH_RISK = 0.6


def validate_threshold(threshold: float) -> float:
    """Return the decision threshold, raising ``InvalidInputError`` if it is outside [0, 1]."""
    if not 0 <= threshold <= 1:
        raise InvalidInputError(
            f"The threshold must lie within 0 and 1, not {threshold}."
        )
    return threshold


def risk_level(probability_col: str) -> Column:
    """Classify a probability as LOW, MEDIUM or HIGH, independently of the decision threshold."""
    probability = F.col(probability_col)
    return (
        F.when(probability < MEDIUM_RISK, "LOW")
        .when(probability < HIGH_RISK, "MEDIUM")
        .otherwise("HIGH")
    )


def decision(threshold: float = DEFAULT_THRESHOLD) -> dict[str, Column]:
    """Derive the prediction and risk level from ``fraud_probability``, then round it for storage."""
    return {
        "fraud_prediction": F.col("fraud_probability") >= validate_threshold(threshold),
        "risk_level": risk_level("fraud_probability"),
        "fraud_probability": F.round("fraud_probability", 6),
    }
