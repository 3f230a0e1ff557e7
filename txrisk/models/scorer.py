"""The model interface used by scoring jobs."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame

from txrisk.errors import InvalidInputError

# Model version recorded on predictions unless the model specifies its own.
DEFAULT_VERSION = "multi-model-v1"


class Scorer(Protocol):
    """A model that predicts a money laundering probability from feature columns."""

    version: str

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an unrounded ``fraud_probability`` column."""


def require_features(df: DataFrame, features: Iterable[str]) -> None:
    """Raise ``InvalidInputError`` if ``df`` is missing any of the ``features`` columns."""
    if missing := [name for name in features if name not in df.columns]:
        raise InvalidInputError(
            f"The rows lack the model's features {', '.join(missing)}."
        )
