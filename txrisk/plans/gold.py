"""The gold feature table, and the smaller feature tables that follow silver load by load.

Each ``merge_`` job takes the stored transfers of one load. Loads come in ascending order, and a
load that is merged again, in whole or after a stop, changes nothing.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.operators import graph, profiles, velocity
from txrisk.operators.features import gold_features
from txrisk.operators.keyed import null_safe_join
from txrisk.operators.pagerank import compute_converged_pagerank, pagerank
from txrisk.operators.skew import semi_join_on_keys
from txrisk.plans.audit import MergeLog
from txrisk.runtime import run_concurrently, measured, scratch_scope
from txrisk.schemas import ACCOUNT_PAIR, MODEL_FEATURES
from txrisk.sources.warehouse import BASE_LOAD, Warehouse

log = logging.getLogger(__name__)

MergeFn = Callable[[Warehouse, DataFrame, int], None]


@scratch_scope()
def build_gold(warehouse: Warehouse, silver: DataFrame | None = None) -> int:
    """Replace the gold table by silver's columns plus all features, and return its rows.

    ``silver`` is a stored table, by default the warehouse's own. Gold is partitioned by silver's
    loads, and the old table stays until the new one is written. The intermediate tables go at the
    end, so that they take no disk from the training or scoring that follows.
    """
    silver = warehouse.silver.read() if silver is None else silver
    if silver.isEmpty():
        raise InvalidInputError(
            "Silver is empty; load and clean transfers before building gold."
        )
    features = warehouse.gold.padded(gold_features(silver))
    features = features.withColumn("load_no", F.coalesce("load_no", F.lit(BASE_LOAD)))
    _, written = measured(warehouse.gold.swap, features, rows=F.count("*"))
    log.info(
        "Built gold: %d rows with %d features", written["rows"], len(MODEL_FEATURES)
    )
    return written["rows"]


def _once_per_load(merge: MergeFn) -> MergeFn:
    """Skip the loads that ``merge`` has finished, and record each one that it finishes."""

    @wraps(merge)
    def logged(warehouse: Warehouse, transfers: DataFrame, load_no: int) -> None:
        merged = MergeLog(warehouse.feature_log, merge.__name__)
        if merged.pending([load_no]):
            merge(warehouse, transfers, load_no)
            merged.record([load_no])

    return logged


@_once_per_load
def merge_profiles(warehouse: Warehouse, transfers: DataFrame, load_no: int) -> None:
    """Update the profiles of a load's senders and insert new ones, without reading older loads.

    Every sender-receiver pair is stored with the load that first had it, which keeps the number of
    counterparties exact.
    """
    known = warehouse.counterparties.create().read().filter(F.col("load_no") < load_no)
    pairs = transfers.select(*ACCOUNT_PAIR).filter("to_account IS NOT NULL").distinct()
    if warehouse.counterparties.partitions():
        met_before = semi_join_on_keys(pairs, known, list(ACCOUNT_PAIR))
        pairs = null_safe_join(pairs, met_before, list(ACCOUNT_PAIR), "left_anti")
    warehouse.counterparties.replace_partitions(
        pairs.withColumn("load_no", F.lit(load_no))
    )

    totals = profiles.aggregate_sender_totals(
        transfers, pairs=warehouse.counterparties.read([load_no])
    )
    totals = totals.withColumn("first_load", F.lit(load_no))
    warehouse.profiles.add_up(
        profiles.with_statistics(totals), load_no, profiles.add_profiles
    )


@_once_per_load
def merge_velocity(warehouse: Warehouse, transfers: DataFrame, load_no: int) -> None:
    """Insert the velocity features of a load and correct the older rows that it changes."""
    new = transfers.withColumns(
        {"load_no": F.lit(load_no), "row_id": F.col("transaction_id")}
    )
    if warehouse.velocity.partitions():
        stored = warehouse.velocity.read().filter(F.col("load_no") < load_no)
        changes = velocity.compute_velocity_updates(stored, new)
    else:
        changes = velocity.with_velocity(velocity.order_by_time(new))
    warehouse.velocity.upsert(changes.withColumn("changed_by_load", F.lit(load_no)))


@_once_per_load
def merge_edges(warehouse: Warehouse, transfers: DataFrame, load_no: int) -> None:
    """Store the edges of a load. Readers add them up, so older edges are never rewritten."""
    edges = graph.build_transfer_edges(transfers).withColumn("load_no", F.lit(load_no))
    warehouse.edges.create().replace_partitions(edges)


def build_ranks(warehouse: Warehouse) -> None:
    """Rank the accounts of the stored edges by the rule that the gold features use."""
    ranking = pagerank(graph.aggregate_edges(warehouse.edges.read()))
    warehouse.ranks.create().replace_partitions(
        ranking.accounts.withColumn("is_new", F.lit(True))
    )


def refresh_ranks(warehouse: Warehouse) -> None:
    """Replace the stored ranks by the fixed point on the stored edges, starting from them."""
    edges = graph.aggregate_edges(warehouse.edges.read())
    ranks = warehouse.ranks.create()
    ranks.replace_partitions(compute_converged_pagerank(edges, earlier=ranks.read()))


def merge_pending_silver_loads(
    warehouse: Warehouse, merge: MergeFn, before: float = math.inf
) -> None:
    """Apply one of the ``merge_`` jobs to the silver loads ``before`` a number that it lacks."""
    loads = [load_no for load_no in warehouse.silver.partitions() if load_no < before]
    for load_no in MergeLog(warehouse.feature_log, merge.__name__).pending(loads):
        merge(warehouse, warehouse.silver.read([load_no]), load_no)


def sync_graph(
    warehouse: Warehouse, rank: Callable[[Warehouse], None] = build_ranks
) -> None:
    """Merge the edges of new silver loads, and ``rank`` again unless the ranks cover all loads."""
    merge_pending_silver_loads(warehouse, merge_edges)
    ranked = MergeLog(warehouse.feature_log, rank.__name__)
    if loads := ranked.pending(warehouse.silver.partitions()):
        rank(warehouse)
        ranked.record(loads)


def update_features(warehouse: Warehouse) -> None:
    """Bring profiles, velocity, edges and fixed-point ranks up to date with silver."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_pending_silver_loads(warehouse, merge_profiles),
        lambda: merge_pending_silver_loads(warehouse, merge_velocity),
        lambda: sync_graph(warehouse, refresh_ranks),
    )
