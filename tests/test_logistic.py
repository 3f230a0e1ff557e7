"""Tests that logistic regression converges in few passes, even with correlated features."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import count_spark_jobs
from txrisk.models.classifiers import LOGISTIC_REGRESSION, FittedModel, TrainingSet
from txrisk.schemas import LABEL


@pytest.fixture(scope="module")
def table():
    """Return synthetic data with correlated, heavy-tailed, duplicate and constant features."""
    rng = np.random.default_rng(3)
    correlated = (rng.normal(size=(6000, 12)) * 0.6 ** np.arange(12)) @ rng.normal(
        size=(12, 12)
    )
    tail = rng.lognormal(sigma=3, size=6000)
    flag = rng.integers(2, size=6000)
    labels = (
        rng.logistic(size=6000)
        < correlated[:, 0] - correlated[:, 1] + flag + tail / 100 - 5
    )
    features = {f"mixed_{i}": values for i, values in enumerate(correlated.T)}
    features |= {
        "tail": tail,
        "flag": flag,
        "same_flag": flag,
        "constant": np.full(6000, 0.1),
    }
    return pa.table({"transaction_id": np.arange(6000), LABEL: labels, **features})


@pytest.fixture(scope="module")
def training(spark, table):
    return TrainingSet.of(spark.createDataFrame(table), table.column_names[2:])


def test_saved_model_minimizes_loss_in_few_passes(spark, table, training, tmp_path):
    models, path = [], str(tmp_path / "model")
    assert (
        count_spark_jobs(
            spark, lambda: models.append(LOGISTIC_REGRESSION.fit(training))
        )
        < 20
    )
    models[0].save(path)
    _, scaler, classifier = FittedModel.load(
        spark, "logistic_regression", path
    ).pipeline.stages
    *coefficients, constant_coefficient = classifier.coefficients.toArray()

    labels, *columns, _ = (column.to_numpy() for column in table.columns[1:])
    scaled = np.array(
        [(values - values.mean()) / values.std(ddof=1) for values in columns]
    )
    weights = 0.1 * len(labels) / (2 * np.where(labels, labels.sum(), (~labels).sum()))
    errors = weights * (
        1 / (1 + np.exp(-classifier.intercept - coefficients @ scaled)) - labels
    )
    assert np.abs([errors.sum(), *(scaled @ errors + coefficients)]).max() < 1e-3
    assert constant_coefficient == 0 == scaler.std[-1]


def test_scaler_and_coefficients_are_fitted_from_single_scan(spark, table, training):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: rows_read.add(1) or value, "double")
    df = training.rows.withColumn("tail", counting_udf("tail"))
    model = LOGISTIC_REGRESSION.fit_table(TrainingSet.of(df, training.features))
    assert rows_read.value == len(table)
    for name, (center, scale, _) in model.terms.items():
        values = table[name].to_numpy()
        expected = (0.1, 1) if name == "constant" else (values.mean(), values.std())
        assert (center, scale) == pytest.approx(expected, rel=1e-11)


def test_spark_ml_param_overrides_are_applied(training):
    assert (
        LOGISTIC_REGRESSION.tuned(fitIntercept=False).fit_table(training).intercept == 0
    )
