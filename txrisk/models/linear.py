"""Logistic regression stored as a coefficient table and evaluated as a single SQL expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.models.scorer import DEFAULT_VERSION, require_features
from txrisk.schemas import MODEL_FEATURES

INTERCEPT = "intercept"
# Scale terms by an exact power of two before summing, so finite features cannot overflow to NaN.
SUM_SCALE = 2.0**-200


class Term(NamedTuple):
    """A feature's contribution to the log-odds: ``coefficient * (value - center) / spread``."""

    center: float
    spread: float
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with an intercept and one term per feature."""

    intercept: float
    terms: Mapping[str, Term]
    version: str = DEFAULT_VERSION

    @classmethod
    def from_table(cls, df: DataFrame, version: str = DEFAULT_VERSION) -> LinearModel:
        """Load the intercept and feature terms from a coefficient table, ignoring other rows."""
        names = (INTERCEPT, *MODEL_FEATURES)
        terms_df = df.filter(f"feature_name IN {names}").select(
            "feature_name", *Term._fields
        )
        rows = terms_df.take(len(names) + 1)
        terms = {name: Term(*values) for name, *values in rows}
        if len(terms) < len(rows):
            raise InvalidInputError("The scoring model names a feature twice.")
        if missing := [name for name in names if name not in terms]:
            raise InvalidInputError(f"The scoring model lacks {', '.join(missing)}.")
        for name, term in terms.items():
            if not all(value is not None and math.isfinite(value) for value in term):
                raise InvalidInputError(
                    f"The scoring model has no usable numbers for {name}."
                )
        feature_terms = {name: terms[name] for name in MODEL_FEATURES}
        return cls(terms[INTERCEPT].coefficient, feature_terms, version)

    def to_rows(self) -> list[dict[str, Any]]:
        """Return the coefficient table rows in the format expected by :meth:`from_table`."""
        terms = {INTERCEPT: Term(0.0, 1.0, self.intercept), **self.terms}
        return [
            {"feature_name": name, "feature_index": index, **term._asdict()}
            for index, (name, term) in enumerate(terms.items())
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an unrounded ``fraud_probability`` column.

        A ``spread`` (standard deviation) of 0 is treated as 1.
        """
        require_features(df, self.terms)
        scaled_sum_sql = " + ".join(
            f"{SUM_SCALE * coefficient / (std or 1)}D * ({name} - ({mean}D))"
            for name, (mean, std, coefficient) in self.terms.items()
        )
        log_odds_sql = f"{self.intercept}D + ({scaled_sum_sql}) / {SUM_SCALE}D"
        return df.withColumn(
            "fraud_probability", F.expr(f"1 / (1 + exp(-({log_odds_sql})))")
        )
