"""Registry of saved models and their metadata.

Each training run writes to its own directory and nothing is overwritten. The serving model is the
most recently published one, so promoting a model or rolling back only appends a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.clock import ID_GENERATOR
from txrisk.errors import InvalidInputError, MissingInputError
from txrisk.models.classifiers import FittedModel, Model, get_best_rounds
from txrisk.runtime import create_metadata_df
from txrisk.sources.warehouse import Warehouse

FEATURE_NAMES_SCHEMA = {"feature_names": "array<string>"}
IMPORTANCES_SCHEMA = {
    "model_name": "string",
    "features": "array<struct<feature_name: string, importance: double>>",
}
BOOSTING_ROUNDS_SCHEMA = {
    "round_no": "int",
    "validation_loss": "double",
    "best_round": "int",
}
MAX_TOP_FEATURES = 100


def read_training_log(warehouse: Warehouse) -> DataFrame:
    """Return the models logged by all training runs, with a 1-based ``training_no`` for each run.

    ``serving_model`` and ``serving_training_no`` come from the publication history and identify
    the model serving immediately after each run. Both source tables have only a few rows per run.
    """
    runs = warehouse.model_runs.create().read()
    window = Window.orderBy("training_id")
    first_published = (
        warehouse.published_models.create()
        .read()
        .groupBy("training_id")
        .agg(F.min_by("model_name", "publication_id").alias("published"))
    )
    trainings = (
        runs.select("training_id")
        .distinct()
        .join(first_published, "training_id", "left")
    )
    published_training_no = F.when(F.col("published").isNotNull(), F.col("training_no"))
    serving_history = trainings.withColumn(
        "training_no", F.row_number().over(window)
    ).select(
        "training_id",
        "training_no",
        F.last("published", ignorenulls=True).over(window).alias("serving_model"),
        F.max(published_training_no).over(window).alias("serving_training_no"),
    )
    return runs.join(serving_history, "training_id")
