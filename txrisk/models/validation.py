"""Out-of-sample model evaluation: stratified cross-validation and time-based backtesting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.calendar import temporal_features
from txrisk.models.classifiers import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Recipe,
    TrainingSet,
)
from txrisk.models.split import stratified_folds
from txrisk.operators.curves import compute_operating_points, count_labels_by_score
from txrisk.operators.metrics import quality
from txrisk.operators.point_in_time import PRIOR_FEATURES, with_prior_features
from txrisk.operators.velocity import TIME_ORDER
from txrisk.runtime import stage
from txrisk.schemas import ACCOUNT_PAIR, LABEL, VELOCITY_FEATURES


def cross_validate(
    gold_df: DataFrame, trainer: Recipe = LOGISTIC_REGRESSION, num_folds: int = 5
) -> DataFrame:
    """Run stratified k-fold cross-validation and return the metrics for each fold.

    The scaler, class weights and model are fitted on the training folds only.
    """
    folds_df = stratified_folds(gold_df, num_folds)
    fold_cols = ["fold_no", "train_rows"]

    def score_fold(fold_no: int) -> DataFrame:
        training = TrainingSet.of(folds_df.filter(F.col("fold_no") != fold_no))
        scored_df = trainer.fit(training).score(
            folds_df.filter(F.col("fold_no") == fold_no)
        )
        result_df = scored_df.withColumn(
            "train_rows", F.lit(training.size).cast("long")
        )
        return result_df.select(*fold_cols, LABEL, "fraud_probability")

    # Fit the folds sequentially: each fit caches its training data, so concurrent fits would hold
    # several copies of the table.
    scored_df = reduce(DataFrame.unionByName, map(score_fold, range(1, num_folds + 1)))
    return quality(
        compute_operating_points(
            count_labels_by_score(scored_df, fold_cols), fold_cols
        ),
        fold_cols,
    ).selectExpr(
        *fold_cols,
        "total_predictions AS test_rows",
        "positives AS test_positives",
        "roc_auc",
        "pr_auc",
    )


def backtest(
    transfers: DataFrame, trainer: Recipe = RANDOM_FOREST, test_days: int = 14
) -> DataFrame:
    """Score labelled transfers in the last ``test_days`` days with a model fitted on earlier ones.

    The gold features aggregate over the whole table, including future rows. To avoid data leakage,
    this uses only point-in-time features that were available when each transfer occurred.
    """
    calendar_cols = temporal_features()
    base_features = ["amount_usd", "is_cross_border", "currency_mismatch"]
    features = [*base_features, *calendar_cols, *VELOCITY_FEATURES, *PRIOR_FEATURES]
    last_day = transfers.agg(F.max(F.unix_date("transaction_date"))).first()[0]
    is_test = F.unix_date("transaction_date") + test_days > last_day
    input_df = transfers.select(
        "transaction_id", *ACCOUNT_PAIR, *TIME_ORDER, *base_features, LABEL
    )
    labelled_df = (
        with_prior_features(input_df).withColumns(calendar_cols).dropna(subset=[LABEL])
    )
    df = stage(
        labelled_df.selectExpr("transaction_id", "transaction_date", LABEL, *features)
    )
    return trainer.fit(TrainingSet.of(df.filter(~is_test), features)).score(
        df.filter(is_test)
    )
