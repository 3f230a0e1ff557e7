"""Tests that tree ensembles train on all rows in few Spark jobs, regardless of partitioning."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import to_sorted_tuples, assert_rows_equal, count_spark_jobs
from txrisk.errors import InvalidInputError
from txrisk.models.classifiers import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    FittedModel,
    TrainingSet,
)
from txrisk.schemas import LABEL

FEATURES = ["first", "second", "third"]


def generate_transfers(spark, num_rows, num_partitions=3):
    """Generate synthetic transfers whose laundering rate rises with the first two features."""
    feature_exprs = (f"pmod(hash(id, '{name}'), 20) AS {name}" for name in FEATURES)
    features_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id AS transaction_id", *feature_exprs
    )
    return features_df.selectExpr(
        "*", f"pmod(hash(transaction_id), 900) < first * second AS {LABEL}"
    )


def test_boosting_runs_one_job_per_round(spark):
    training_set = TrainingSet.of(generate_transfers(spark, 5000), FEATURES)
    assert (
        count_spark_jobs(
            spark, lambda: BOOSTED_TREES.tuned(maxIter=12).fit(training_set)
        )
        < 12 + 20
    )


def test_forest_runs_one_job_per_level_regardless_of_tree_count(spark):
    training_set = TrainingSet.of(generate_transfers(spark, 5000), FEATURES)
    trainer = RANDOM_FOREST.tuned(numTrees=60, maxDepth=4)
    assert count_spark_jobs(spark, lambda: trainer.fit(training_set)) <= 4 + 3


@pytest.mark.parametrize(
    "recipe",
    [RANDOM_FOREST.tuned(numTrees=4, maxDepth=8), BOOSTED_TREES.tuned(maxIter=3)],
)
def test_tree_models_are_unaffected_by_partitioning_and_save_load(
    spark, tmp_path, recipe
):
    df = generate_transfers(spark, 5000)
    model = recipe.fit(TrainingSet.of(df, FEATURES))
    recipe.fit(TrainingSet.of(generate_transfers(spark, 5000, 5), FEATURES)).save(
        str(tmp_path / "model")
    )
    loaded_model = FittedModel.load(spark, recipe.name, str(tmp_path / "model"))
    assert_rows_equal(loaded_model.score(df), to_sorted_tuples(model.score(df)))
    assert loaded_model.importances() == model.importances()
    assert loaded_model.importances()[-1][0] == "third"


def test_rejects_unknown_tree_hyperparameter(spark):
    with pytest.raises(InvalidInputError, match="no setting maxLeaves"):
        RANDOM_FOREST.tuned(maxLeaves=3).fit(
            TrainingSet.of(generate_transfers(spark, 500), FEATURES)
        )


def test_forest_save_and_load_each_run_at_most_two_jobs(spark, tmp_path):
    trainer = RANDOM_FOREST.tuned(numTrees=60, maxDepth=2)
    path = str(tmp_path / "model")
    model = trainer.fit(TrainingSet.of(generate_transfers(spark, 2000), FEATURES))
    assert count_spark_jobs(spark, lambda: model.save(path)) <= 2
    assert (
        count_spark_jobs(spark, lambda: FittedModel.load(spark, trainer.name, path))
        <= 2
    )


def test_boosting_stops_early_without_fitting_extra_rounds(spark):
    trainer = replace(BOOSTED_TREES.tuned(maxDepth=3, stepSize=1.0), patience=2)
    training_set = TrainingSet.of(generate_transfers(spark, 2000), FEATURES)
    models = []
    num_jobs = count_spark_jobs(spark, lambda: models.append(trainer.fit(training_set)))
    assert num_jobs < len(models[0].validation_losses) + 20 < trainer.first_rounds
    assert sum(
        importance for _, importance in models[0].importances()
    ) == pytest.approx(1, abs=1e-3)
