"""Tests for PageRank against a dense-matrix reference implementation."""

import numpy as np
import pytest

from tests.support import collect_by_key, column, run_sql, make_silver_df
from txrisk.errors import NotConvergedError
from txrisk.operators.graph import build_transfer_edges
from txrisk.operators.pagerank import compute_converged_pagerank, pagerank
from txrisk.queries import features, features_sql
from txrisk.runtime import create_metadata_df

# A and B form a two-node cycle, the worst case for convergence. D's only outgoing amount is 0.00.
ACCOUNTS = "ABCDE"
TRANSFERS = [*zip("ABCCCDE", "BAACDEA", [5, 1, 6, 3, 1, 0, 2])]


@pytest.fixture
def edges(spark):
    senders, receivers, amounts = zip(*TRANSFERS)
    df = make_silver_df(
        spark, from_account=senders, to_account=receivers, amount_usd=amounts
    )
    return build_transfer_edges(df)


def reference_pagerank(tolerance):
    size = len(ACCOUNTS)
    weights = np.zeros((size, size))
    for sender, receiver, amount in TRANSFERS:
        weights[ACCOUNTS.index(sender), ACCOUNTS.index(receiver)] += amount
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.15 / size + 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    )
    history = [np.full(size, 1 / size)]
    while len(history) < 2 or np.abs(history[-1] - history[-2]).sum() >= tolerance:
        history.append(history[-1] @ transition_matrix)
    return history[-1], len(history) - 1


def test_ranks_and_iteration_count_match_reference(edges):
    expected, iterations = reference_pagerank(len(ACCOUNTS) * 1e-6)
    result = pagerank(edges)
    assert result.iterations == iterations > 50
    assert column(result.accounts, "pagerank", "account_id") == pytest.approx(
        expected, rel=1e-12
    )


def test_raises_when_not_converged_within_max_iterations(edges):
    with pytest.raises(NotConvergedError, match="3 iterations"):
        pagerank(edges, max_iterations=3)


def test_converges_from_poor_initial_ranks(spark, edges):
    schema = {"account_id": "string", "pagerank": "double"}
    initial_ranks_df = create_metadata_df(
        spark, [{"account_id": "B", "pagerank": 1.0}], schema
    )
    ranks_df = compute_converged_pagerank(edges, initial_ranks_df)
    assert column(ranks_df, "pagerank", "account_id") == pytest.approx(
        reference_pagerank(1e-12)[0], rel=1e-3
    )
    assert column(ranks_df, "is_new", "account_id") == [True, False, True, True, True]


@pytest.mark.usefixtures("as_if_large")
def test_refreshed_ranks_are_within_tolerance(spark, odd_dir):
    expected = collect_by_key(
        run_sql(features_sql.FIXED_POINT_RANKS, odd_dir), "account_id"
    )
    for row in expected.values():
        row["pagerank"] = pytest.approx(row["pagerank"], rel=1e-3)
    assert (
        collect_by_key(features.refresh_pagerank(spark, odd_dir), "account_id")
        == expected
    )
