"""Class-weighted logistic regression, random forest and gradient-boosted tree classifiers."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.models.boosting import boosting_rounds
from txrisk.models.forest import grow_forest
from txrisk.models.linear import LinearModel, Term
from txrisk.models.logistic import Problem, column_batches, minimise, standardised
from txrisk.models.scorer import DEFAULT_VERSION, require_features
from txrisk.models.split import SEED, stratified_split
from txrisk.models.trees import (
    Ensemble,
    TreeSettings,
    bin_edges,
    binned_blocks,
    feature_array,
)
from txrisk.runtime import MIN_TASKS, get_shared_dir
from txrisk.schemas import LABEL, MODEL_FEATURES
from txrisk.session import rebind_to_session, create_iteration_session
from txrisk.sources import filesystem

COLUMN_PARAMS = {"labelCol": "label", "weightCol": "weight"}
IMPORTANCE_DECIMALS = 4


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data with its feature names and class counts."""

    rows: DataFrame
    features: list[str]
    positives: int
    negatives: int

    @classmethod
    def of(
        cls, labelled_df: DataFrame, features: Collection[str] = MODEL_FEATURES
    ) -> TrainingSet:
        """Build a training set and count the rows in each class.

        The input should be stored or staged, as models read it directly without making a copy.
        """
        require_features(labelled_df, features)
        class_counts = dict(labelled_df.groupBy(LABEL).count().collect())
        if set(class_counts) != {True, False}:
            raise InvalidInputError(
                "Training needs both laundering and legitimate transfers."
            )
        df = labelled_df.select("transaction_id", LABEL, *features)
        return cls(df, list(features), class_counts[True], class_counts[False])

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.positives + self.negatives

    @property
    def balanced_weights(self) -> list[float]:
        """The ``[legitimate, laundering]`` weights that give both classes equal total weight."""
        return [self.size / (2 * count) for count in (self.negatives, self.positives)]

    def weighted(self, class_weight: float) -> DataFrame:
        """Return feature vectors with a ``weight`` that sums to ``class_weight`` in each class."""
        class_count = F.when(F.col(LABEL), self.positives).otherwise(self.negatives)
        vectors_df = self.rows.select(
            F.col(LABEL).cast("double").alias("label"),
            array_to_vector(feature_array(self.features)).alias("features"),
            (class_weight / class_count).alias("weight"),
        )
        # Fit in a separate session: a fitted model references its session, which Spark 4.1 cannot
        # serialize to executors once the session has observed any metrics.
        return rebind_to_session(
            vectors_df, create_iteration_session(self.rows.sparkSession, MIN_TASKS)
        )


def _solution_to_linear_model(
    features: Sequence[str],
    means: np.ndarray,
    stds: np.ndarray,
    solution: np.ndarray,
    std_scale: float,
) -> LinearModel:
    """Build a linear model from ``[intercept, *coefficients]``.

    The standard deviations and coefficients are both rescaled by ``std_scale``.
    """
    scaled_stds = (std or 1.0 for std in (stds * std_scale).tolist())
    terms = map(Term, means.tolist(), scaled_stds, (solution[1:] * std_scale).tolist())
    return LinearModel(float(solution[0]), dict(zip(features, terms)))


def _classifier_to_linear_model(
    features: Sequence[str],
    scaler: StandardScalerModel,
    classifier: LogisticRegressionModel,
    std_scale: float = 1.0,
) -> LinearModel:
    """Return an equivalent model that scores with one SQL expression, avoiding per-row vectors."""
    solution = np.r_[classifier.intercept, classifier.coefficients.toArray()]
    return _solution_to_linear_model(
        features, scaler.mean.toArray(), scaler.std.toArray(), solution, std_scale
    )


def _fit_scaler(vectors_df: DataFrame) -> StandardScalerModel:
    return StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        vectors_df
    )


def _build_scaler_model(spark: SparkSession, problem: Problem) -> StandardScalerModel:
    """Build a scaler pipeline stage from precomputed means and standard deviations.

    Spark ML can only create this stage by fitting, so fit on ``mean - std``, ``mean`` and
    ``mean + std``, which have exactly the required mean and sample standard deviation.
    """
    feature_stats = zip(problem.centers.tolist(), problem.spreads.tolist())
    values_sql = ", ".join(f"{mean}D + id * {std}D" for mean, std in feature_stats)
    vector = array_to_vector(F.expr(f"array({values_sql})"))
    return _fit_scaler(spark.range(-1, 2, 1, 1).select(vector.alias("features")))


def _build_logistic_stage(
    spark: SparkSession, solution: np.ndarray
) -> LogisticRegressionModel:
    """Build a logistic regression pipeline stage from ``[intercept, *coefficients]``.

    Spark ML can only create this stage by fitting. Equal lower and upper bounds fix every
    parameter, so the two dummy rows only determine the number of features and classes.
    """
    num_features = len(solution) - 1
    intercept = Vectors.dense(solution[:1])
    coefficients = Matrices.dense(1, num_features, solution[1:])
    label = F.col("id").cast("double")
    dummy_cols = {
        "label": label,
        "scaled": array_to_vector(F.array_repeat(label, num_features)),
    }
    estimator = LogisticRegression(
        featuresCol="scaled",
        maxIter=0,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    )
    return estimator.fit(spark.range(0, 2, 1, 1).withColumns(dummy_cols))


def _rank_importances(
    features: Sequence[str], importances: np.ndarray
) -> list[tuple[str, float]]:
    rounded = zip(features, importances.round(IMPORTANCE_DECIMALS).tolist())
    return sorted(rounded, key=lambda entry: -entry[1])


@dataclass(frozen=True)
class FittedModel:
    """A fitted Spark ML pipeline whose first stage defines the feature order."""

    name: str
    pipeline: PipelineModel
    version: str = DEFAULT_VERSION
    validation_losses: Sequence[float] = ()

    @classmethod
    def load(cls, spark: SparkSession, name: str, path: str) -> Model:
        """Load a saved Spark ML pipeline or tree ensemble."""
        filesystem.require_exists(spark, path, f"saved {name} model")
        if filesystem.exists(spark, filesystem.join(path, "trees")):
            return FittedTrees(spark, name, Ensemble.load(spark, path))
        return cls(name, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature order to ``path``, which must not already exist."""
        self.pipeline.save(path)

    @property
    def features(self) -> list[str]:
        """The input column names, in feature vector order."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def classifiers(self) -> list[ProbabilisticClassificationModel]:
        """The stages whose probabilities are averaged: one classifier or several sub-forests."""
        stages = self.pipeline.stages
        return [
            stage
            for stage in stages
            if isinstance(stage, ProbabilisticClassificationModel)
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an unrounded ``fraud_probability`` column."""
        require_features(df, self.features)
        if isinstance(self.pipeline.stages[-1], LogisticRegressionModel):
            return _classifier_to_linear_model(
                self.features, *self.pipeline.stages[1:]
            ).score(df)
        probabilities = [
            vector_to_array(clf.getProbabilityCol())[1] for clf in self.classifiers
        ]
        mean_probability = (sum(probabilities) / len(probabilities)).alias(
            "fraud_probability"
        )
        return self.pipeline.transform(df).select(*df.columns, mean_probability)

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances in descending order, breaking ties by feature order.

        Importance is the absolute standardised coefficient for linear models and the fraction of
        total impurity reduction for trees.
        """

        def get_importances(clf: ProbabilisticClassificationModel) -> np.ndarray:
            is_linear = isinstance(clf, LogisticRegressionModel)
            return np.abs(
                (clf.coefficients if is_linear else clf.featureImportances).toArray()
            )

        return _rank_importances(
            self.features,
            np.mean([get_importances(clf) for clf in self.classifiers], axis=0),
        )


@dataclass(frozen=True)
class FittedTrees:
    """A fitted random forest or boosted tree ensemble, used like a :class:`FittedModel`.

    Per-round ``validation_losses`` are only available on newly fitted boosted trees.
    """

    spark: SparkSession
    name: str
    ensemble: Ensemble
    version: str = DEFAULT_VERSION
    validation_losses: Sequence[float] = ()

    def save(self, path: str) -> None:
        """Save the model and its feature order to ``path``, which must not already exist."""
        self.ensemble.save(self.spark, path)

    @property
    def features(self) -> list[str]:
        """The input column names, in feature order."""
        return self.ensemble.features

    @property
    def classifiers(self) -> list[Ensemble]:
        """The ensemble, as a single-element list."""
        return [self.ensemble]

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an unrounded ``fraud_probability`` column."""
        require_features(df, self.features)
        return df.withColumn(
            "fraud_probability", self.ensemble.probability(df.sparkSession)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return impurity-based importances in descending order, breaking ties by feature order."""
        return _rank_importances(self.features, self.ensemble.importances())


Model = FittedModel | FittedTrees


@dataclass(frozen=True)
class Recipe(ABC):
    """Base class for model trainers. The keys of ``settings`` are Spark ML parameter names."""

    name: str
    settings: Mapping[str, Any]

    def tuned(self, **overrides: Any) -> Recipe:
        """Return a copy of this trainer with the given settings overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def parameters(self) -> dict[str, Any]:
        """Return all training parameters as a flat dict for the run log."""
        params = asdict(self)
        return params.pop("settings") | params

    @abstractmethod
    def headline(self, training: TrainingSet) -> dict[str, Any]:
        """Return the main hyperparameters under the names used by most ML libraries."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Fit a model using only the data in ``training``."""


@dataclass(frozen=True)
class LogisticRegressionTrainer(Recipe):
    """Trainer for L2-regularised logistic regression with balanced class weights.

    Minimises ``0.5 * ||coefficients||^2 + loss_weight * balanced_log_loss`` with Newton's method,
    in about ten passes over the data. Any setting other than ``maxIter``, such as a different
    penalty, falls back to Spark ML's solver, which needs many more passes.
    """

    loss_weight: float = 0.1

    def headline(self, training: TrainingSet) -> dict[str, Any]:
        max_iter = self.settings["maxIter"]
        return {"C": self.loss_weight, "max_iter": max_iter, "class_weight": "balanced"}

    def fit(self, training: TrainingSet) -> FittedModel:
        assembler = VectorAssembler(inputCols=training.features, outputCol="features")
        return FittedModel(
            self.name, PipelineModel([assembler, *self._stages(training)])
        )

    @property
    def _uses_newton(self) -> bool:
        return self.settings.keys() == {"maxIter"}

    def _solve(self, training: TrainingSet) -> tuple[Problem, np.ndarray]:
        """Fit the scaler and the coefficients, reading the source data only once."""
        class_weights = [
            self.loss_weight * weight for weight in training.balanced_weights
        ]
        with column_batches(training.rows, training.features) as batches:
            problem = standardised(batches, class_weights)
            return problem, minimise(batches, problem, self.settings["maxIter"])

    def _stages(self, training: TrainingSet) -> list[Transformer]:
        if self._uses_newton:
            problem, solution = self._solve(training)
            spark = create_iteration_session(training.rows.sparkSession, MIN_TASKS)
            return [
                _build_scaler_model(spark, problem),
                _build_logistic_stage(spark, solution),
            ]
        weighted_df = training.weighted(training.size / 2)
        scaler = _fit_scaler(weighted_df)
        classifier = LogisticRegression(
            featuresCol="scaled",
            regParam=1 / (self.loss_weight * training.size),
            standardization=False,
            **COLUMN_PARAMS,
            **self.settings,
        )
        return [scaler, classifier.fit(scaler.transform(weighted_df))]

    def fit_table(self, training: TrainingSet) -> LinearModel:
        """Fit a linear model with coefficients rescaled to population standard deviations."""
        std_scale = math.sqrt(1 - 1 / training.size)
        if self._uses_newton:
            (means, stds, _), solution = self._solve(training)
            return _solution_to_linear_model(
                training.features, means, stds, solution, std_scale
            )
        return _classifier_to_linear_model(
            training.features, *self._stages(training), std_scale
        )


@dataclass(frozen=True)
class RandomForestTrainer(Recipe):
    """Trainer for a random forest with balanced class weights."""

    def headline(self, training: TrainingSet) -> dict[str, Any]:
        num_trees = self.settings["numTrees"]
        max_depth = self.settings["maxDepth"]
        return {
            "n_estimators": num_trees,
            "max_depth": max_depth,
            "class_weight": "balanced",
        }

    def fit(self, training: TrainingSet) -> FittedTrees:
        df = training.rows
        features = training.features
        settings = TreeSettings.of(self.settings)
        edges = bin_edges(df, features, training.size)
        blocks = binned_blocks(
            df, features, edges, training.size, held_out=F.lit(False)
        )
        trees = grow_forest(blocks, len(features), training.balanced_weights, settings)
        ensemble = Ensemble(features, edges, boosted=False, trees=trees)
        return FittedTrees(df.sparkSession, self.name, ensemble)


def get_best_rounds(losses: Sequence[float]) -> list[int]:
    """For each round, return the earliest round (1-based) with the lowest loss so far."""
    running_min = accumulate(
        ((loss, round_no) for round_no, loss in enumerate(losses, start=1)), min
    )
    return [round_no for _, round_no in running_min]


def find_early_stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the first round at which the loss has not improved for ``patience`` rounds, if any."""
    rounds = enumerate(get_best_rounds(losses), start=1)
    return next(
        (round_no for round_no, best in rounds if round_no - best >= patience), None
    )


@dataclass(frozen=True)
class BoostedTreesTrainer(Recipe):
    """Trainer for gradient-boosted trees with early stopping.

    Training stops after ``patience`` rounds without a lower validation loss and keeps the model
    from the best round. Every row is used for either training or validation. Cumulative row scores
    are checkpointed every ``first_rounds`` rounds to limit recomputation after an executor
    failure. The checkpoint interval does not affect the result.
    """

    validation_share: float = 0.2
    patience: int = 50
    first_rounds: int = 170

    def headline(self, training: TrainingSet) -> dict[str, Any]:
        imbalance_ratio = Decimal(training.negatives) / training.positives
        return {
            "n_estimators": self.settings["maxIter"],
            "learning_rate": self.settings["stepSize"],
            "feature_fraction": float(self.settings["featureSubsetStrategy"]),
            "scale_pos_weight": float(
                imbalance_ratio.quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        }

    def fit(self, training: TrainingSet) -> FittedTrees:
        spark = training.rows.sparkSession
        features = training.features
        settings = TreeSettings.of(self.settings)
        get_shared_dir(spark)
        split_df = stratified_split(
            training.rows, self.validation_share, flag="held_out"
        )
        edges = bin_edges(split_df.filter("NOT held_out"), features, training.size)
        blocks = binned_blocks(
            split_df, features, edges, training.size, F.col("held_out")
        )
        class_weights = [1.0, training.negatives / training.positives]
        rounds = boosting_rounds(
            blocks, len(features), class_weights, settings, self.first_rounds
        )
        trees, losses = [], []
        with closing(rounds):
            for tree, loss in rounds:
                trees.append(tree)
                losses.append(loss)
                if find_early_stopping_round(losses, self.patience):
                    break
        ensemble = Ensemble(
            features, edges, boosted=True, trees=trees[: get_best_rounds(losses)[-1]]
        )
        return FittedTrees(spark, self.name, ensemble, validation_losses=losses)


LOGISTIC_REGRESSION = LogisticRegressionTrainer(
    "logistic_regression", {"maxIter": 1000}
)
RANDOM_FOREST = RandomForestTrainer(
    "random_forest",
    {
        "numTrees": 300,
        "maxDepth": 12,
        "minInstancesPerNode": 10,
        "featureSubsetStrategy": "sqrt",
        "seed": SEED,
    },
)
BOOSTED_TREES = BoostedTreesTrainer(
    "boosted_trees",
    {
        "maxIter": 500,
        "stepSize": 0.05,
        "maxDepth": 6,
        "minInstancesPerNode": 20,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "seed": SEED,
    },
)

# This order breaks ties during model selection.
TRAINERS = (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES)
