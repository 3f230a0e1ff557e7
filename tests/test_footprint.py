"""Tests that large jobs avoid unnecessary copies, sorts and broadcasts."""

import threading
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import (
    to_sorted_tuples,
    assert_rows_equal,
    column,
    get_physical_plan,
    make_silver_df,
)
from txrisk.models import validation
from txrisk.models.classifiers import LOGISTIC_REGRESSION, TrainingSet
from txrisk.operators import pagerank, point_in_time
from txrisk.operators.features import gold_features
from txrisk.operators.graph import build_transfer_edges
from txrisk.operators.skew import BROADCAST_BYTES_SETTING, Lookup, Salting
from txrisk.plans import gold
from txrisk.runtime import get_shared_dir, create_metadata_df, stage
from txrisk.schemas import LABEL, MODEL_FEATURES
from txrisk.session import settings
from txrisk.sources.tables import Table

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic data with noise features and every fourth row labelled as laundering."""
    feature_exprs = (f"hash(id, '{name}') / 1e6D AS {name}" for name in MODEL_FEATURES)
    df = spark.range(200).selectExpr(
        "id AS transaction_id", f"id % 4 = 0 AS {LABEL}", *feature_exprs
    )
    return stage(df)


def make_constant_model():
    return mock.Mock(score=lambda df: df.withColumn("fraud_probability", F.lit(0.5)))


def test_folds_are_fitted_sequentially(labelled):
    threads = []

    def fit(_):
        threads.append(threading.current_thread())
        return make_constant_model()

    folds_df = validation.cross_validate(labelled, mock.Mock(fit=fit))
    assert threads == [threading.current_thread()] * 5
    assert_rows_equal(folds_df.select("train_rows", "test_rows"), [(160, 40)] * 5)


def test_backtest_prunes_unused_columns_before_staging(odd):
    estimator = mock.Mock(fit=lambda _: make_constant_model())
    with mock.patch.object(point_in_time, "stage", wraps=stage) as stage_spy:
        validation.backtest(odd("processed_transactions"), estimator, test_days=1)
    assert not {"from_bank", "payment_format"} & set(
        stage_spy.call_args.args[0].columns
    )


def test_converged_nodes_retain_residuals_without_propagating(spark):
    edge_schema = {"sender": "bigint", "node": "bigint", "share": "double"}
    edge_rows = [(1, 3, 0.5), (2, 3, 0.5), *((node, node, 0.0) for node in (1, 2, 3))]
    edges_df = create_metadata_df(
        spark, [dict(zip(edge_schema, row)) for row in edge_rows], edge_schema
    )
    state_schema = {
        "node": "bigint",
        "echo": "double",
        "passed": "double",
        "pending": "double",
    }
    state_rows = [(1, 1.0, 1.0, 0.001), (2, 1.0, 1.0, -0.016), (3, 1.0, 2.0, 0.002)]
    state_df = create_metadata_df(
        spark, [dict(zip(state_schema, row)) for row in state_rows], state_schema
    )
    result_df = pagerank._PropagationGraph(edges_df, Salting(["sender"])).settle(
        state_df, tolerance=0.01
    )
    assert_rows_equal(
        result_df, [(1, 1.0, 1.0, 0.001), (2, 1.0, 0.984, 0.0), (3, 1.0, 2.0, -0.006)]
    )


def test_pagerank_with_self_loops_is_within_tolerance(spark):
    weights = np.triu(np.arange(1, 37).reshape(6, 6))
    weights[0, 0], weights[5, 5] = 1000, 0
    senders, receivers = (
        indices.astype(str).tolist() for indices in np.nonzero(weights)
    )
    amounts = map(Decimal, weights[weights > 0].tolist())
    df = make_silver_df(
        spark, from_account=senders, to_account=receivers, amount_usd=amounts
    )
    empty_ranks_df = create_metadata_df(
        spark, [], {"account_id": "string", "pagerank": "double"}
    )
    ranks_df = pagerank.compute_converged_pagerank(
        build_transfer_edges(df), empty_ranks_df
    )
    transition_matrix = weights / weights.sum(axis=1, keepdims=True).clip(1)
    exact = np.linalg.solve(np.eye(6) - 0.85 * transition_matrix.T, np.ones(6))
    assert column(ranks_df, "pagerank", "account_id") == pytest.approx(
        exact / exact.sum(), rel=1e-3
    )


def test_gold_write_uses_concurrent_writers_to_avoid_sort(spark, warehouse):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_values = []
    original_value = spark.conf.get(conf_key)
    original_write = Table.replace_partitions

    def write_spy(table, df):
        observed_values.append(int(spark.conf.get(conf_key)))
        original_write(table, df)

    with mock.patch.object(Table, "replace_partitions", write_spy):
        assert (
            gold.build_gold(warehouse, make_silver_df(spark, to_account=["A", "A"]))
            == 2
        )
    assert observed_values[0] > 1 and spark.conf.get(conf_key) == original_value


def test_training_set_scans_source_without_shuffle(labelled):
    plan = get_physical_plan(TrainingSet.of(labelled).weighted(1.0))
    assert "FileScan" in plan and "Exchange" not in plan


def test_logistic_scores_match_ml_pipeline_without_udfs(labelled):
    model = LOGISTIC_REGRESSION.fit(TrainingSet.of(labelled))
    scored_df = model.score(labelled).select("transaction_id", "fraud_probability")
    pipeline_df = model.pipeline.transform(labelled)
    probability = vector_to_array("probability")[1]
    assert_rows_equal(
        scored_df, to_sorted_tuples(pipeline_df.select("transaction_id", probability))
    )
    assert "UDF" not in get_physical_plan(scored_df)


@pytest.mark.usefixtures("as_if_large")
def test_wide_gold_rows_are_not_shuffled(spark):
    with settings(spark, NO_AUTO_BROADCAST):
        plan = get_physical_plan(
            gold_features(stage(make_silver_df(spark, to_account=["A", "A"])))
        )
    assert "Union" in plan and "Exchange" not in plan.partition("Union")[0]


def test_lookup_join_avoids_sort_when_partitions_fit_in_memory(spark, labelled):
    lookup = Lookup.stored(labelled.select("transaction_id"), ["transaction_id"])
    with settings(
        spark, {**NO_AUTO_BROADCAST, BROADCAST_BYTES_SETTING: str(lookup.size)}
    ):
        assert "Sort" not in get_physical_plan(
            lookup.attach(labelled, "transaction_id")
        )


@pytest.mark.usefixtures("as_if_large")
def test_build_gold_cleans_up_intermediate_files(spark, warehouse, odd):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    row_count = gold.build_gold(warehouse, odd("processed_transactions"))
    assert set(shared_dir.rglob("part-*")) <= files_before
    assert warehouse.gold.read().count() == row_count > 0
