"""Weighted PageRank on the money-flow graph.

Edges are partitioned by sender once and the ranks are co-partitioned with them, so each iteration
shuffles only the partial sums of incoming contributions. Senders with too many edges for one task
are salted. Ranks are checkpointed between iterations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import NotConvergedError
from txrisk.operators.graph import compute_node_degrees
from txrisk.operators.skew import Lookup, Salting, total_bytes
from txrisk.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    checkpoint_and_count,
    measured,
    stage,
    choose_num_partitions,
)
from txrisk.schemas import ACCOUNT_RANKS
from txrisk.session import rebind_to_session, create_iteration_session

DAMPING = 0.85
TOLERANCE_PER_ACCOUNT = 1e-6
MAX_ITERATIONS = 100

RELATIVE_ERROR = 0.001
STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 60


@dataclass(frozen=True)
class PageRankResult:
    """Per-account ranks and weighted degrees, their size in bytes, and the iteration count."""

    accounts: DataFrame
    size: int
    iterations: int


@dataclass(frozen=True)
class _Graph:
    """A graph prepared for power iteration.

    Each link contributes a ``share`` of its sender's rank. Every account also has a zero-weight
    self-loop, the only link with a non-null ``is_dangling``. It keeps the account in every result
    and supplies its previous rank, which avoids a join.
    """

    nodes: DataFrame
    links: DataFrame
    salting: Salting
    accounts: int
    dangling: int
    size: int

    def step(self, ranks_df: DataFrame, base_rank: float) -> DataFrame:
        """Set each rank to ``base_rank`` plus incoming contributions, keeping the ``previous`` one."""
        sender_ranks_df = self.salting.repeat(
            ranks_df.selectExpr("account_id AS from_account", "pagerank")
        )
        return (
            self.links.join(
                sender_ranks_df.hint("shuffle_hash"), self.salting.join_keys
            )
            .groupBy("account_id")
            .agg(
                F.expr(
                    f"{base_rank}D + {DAMPING}D * sum(pagerank * share) AS pagerank"
                ),
                F.expr("max(if(is_dangling IS NULL, NULL, pagerank)) AS previous"),
                F.expr("max(is_dangling) AS is_dangling"),
            )
        )


@dataclass(frozen=True)
class _PropagationGraph:
    """A graph with numeric node IDs for propagating rank deltas.

    Self-transfers are solved in closed form, since accounts with them would otherwise converge
    last: an account's rank is its propagated total times the self-loop multiplier ``echo``, which
    also scales its outgoing links. Every account has a zero-weight self-loop to retain its state.
    """

    links: DataFrame
    salting: Salting

    @classmethod
    def of(
        cls, graph: _Graph, initial_df: DataFrame
    ) -> tuple[_PropagationGraph, DataFrame]:
        """Return the propagation graph and the state after propagating ``initial_df``'s ranks."""
        weighted_links_df = graph.links.filter("share > 0")
        self_loops_df = weighted_links_df.filter("from_account = account_id").select(
            "account_id", "share"
        )
        self_loop_multiplier = f"1 / (1 - {DAMPING}D * coalesce(share, 0)) AS echo"
        with_loops_df = initial_df.join(
            self_loops_df.hint("shuffle_hash"), "account_id", "left"
        )
        nodes_df = checkpoint(
            with_loops_df.selectExpr(
                "account_id", "node", "pagerank", self_loop_multiplier
            )
        )
        senders_df = nodes_df.selectExpr(
            "account_id AS from_account", "node AS sender", "echo"
        )
        outgoing_df = weighted_links_df.filter("from_account != account_id").join(
            graph.salting.repeat(senders_df).hint("shuffle_hash"),
            graph.salting.join_keys,
        )
        outgoing_df = outgoing_df.selectExpr(
            "sender", "account_id", f"{DAMPING}D * share * echo AS share"
        )
        receiver_lookup = Lookup(
            nodes_df.select("account_id", "node"), ["account_id"], graph.size
        )
        links_df = stage(
            receiver_lookup.attach(
                outgoing_df, "sender", "inner", weighted_links_df
            ).drop("account_id")
        )
        salting = Salting.of(links_df, ["sender"])
        links_df = links_df.unionByName(
            nodes_df.selectExpr("node AS sender", "node", "0D AS share")
        )
        links_df = checkpoint(
            salting.spread(links_df, "node").repartition(*salting.join_keys)
        )
        propagation_graph = cls(links_df, salting)

        initial_deltas_df = nodes_df.selectExpr(
            "node", "0D AS sent", "pagerank / echo AS change"
        )
        state_df = propagation_graph.send(initial_deltas_df, 0.0).join(
            nodes_df.hint("shuffle_hash"), "node"
        )
        residual = "1 + change - sent AS pending"
        return propagation_graph, checkpoint(
            state_df.selectExpr("node", "echo", "sent AS passed", residual)
        )

    def send(self, deltas_df: DataFrame, tolerance: float) -> DataFrame:
        """Propagate each ``change`` above ``tolerance`` and add it to ``sent``; defer the rest."""
        is_active = f"abs(change) > {tolerance}D"
        is_self_loop = "sender = node"
        sender_deltas_df = self.salting.repeat(
            deltas_df.withColumnRenamed("node", "sender")
        )
        return (
            self.links.join(
                sender_deltas_df.hint("shuffle_hash"), self.salting.join_keys
            )
            .filter(f"{is_active} OR {is_self_loop}")
            .groupBy("node")
            .agg(
                F.expr(
                    f"sum(if({is_self_loop}, sent + if({is_active}, change, 0), 0)) AS sent"
                ),
                F.expr(f"sum(change * if({is_active}, share, 1)) AS change"),
            )
        )

    def settle(self, state_df: DataFrame, tolerance: float) -> DataFrame:
        """Advance the state by several steps, processing only the accounts that deltas reach."""
        is_active = f"abs(pending) > {tolerance}D"
        deltas_df = state_df.filter(is_active).selectExpr(
            "node", "0D AS sent", "pending AS change"
        )
        for _ in range(STEPS_PER_CHECKPOINT):
            deltas_df = self.send(deltas_df, tolerance)
        return state_df.join(deltas_df.hint("shuffle_hash"), "node", "left").selectExpr(
            "node",
            "echo",
            "passed + coalesce(sent, 0) AS passed",
            f"if({is_active}, 0, pending) + coalesce(change, 0) AS pending",
        )


def _prepare_graph(edges_df: DataFrame, checkpointed_rows: int | None = None) -> _Graph:
    spark = edges_df.sparkSession
    if checkpointed_rows is None:
        edges_df, checkpointed_rows = checkpoint_and_count(
            edges_df.drop("transactions")
        )
    build_salting = partial(Salting.of, edges_df, ["from_account"], checkpointed_rows)
    edges_df = rebind_to_session(
        edges_df,
        create_iteration_session(
            spark, choose_num_partitions(spark, checkpointed_rows)
        ),
    )

    weight_exprs = (
        f"double({name}) AS {name}"
        for name in ["in_degree", "out_degree", "out_weight"]
    )
    degrees_df = compute_node_degrees(edges_df).selectExpr("account_id", *weight_exprs)
    metrics = {
        "accounts": F.count("*"),
        "dangling": F.expr("count_if(out_weight = 0)"),
        "size": total_bytes(degrees_df),
    }
    (nodes_df, stats), salting = run_concurrently(
        spark, partial(measured, checkpoint, degrees_df, **metrics), build_salting
    )

    positive_edges_df = edges_df.filter("total_amount > 0").selectExpr(
        "from_account",
        "to_account AS account_id",
        "double(total_amount) AS total_amount",
    )
    self_loops_df = nodes_df.selectExpr(
        "account_id AS from_account", "account_id", "0 AS total_amount"
    )
    senders_df = salting.repeat(
        nodes_df.selectExpr("account_id AS from_account", "out_weight")
    )
    links_df = (
        salting.spread(positive_edges_df.unionByName(self_loops_df), "account_id")
        .join(senders_df.hint("shuffle_hash"), salting.join_keys)
        .selectExpr(
            *salting.join_keys,
            "account_id",
            "if(total_amount > 0, total_amount / out_weight, 0) AS share",
            "if(total_amount > 0, NULL, out_weight = 0) AS is_dangling",
        )
    )
    return _Graph(nodes_df, links_df, salting, **stats)


def pagerank(
    edges_df: DataFrame,
    checkpointed_rows: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> PageRankResult:
    """Run power iteration from uniform ranks until the mean absolute change is below 1e-6.

    The rank of dangling accounts is redistributed uniformly. These are the ranks the models use.
    The convergence criterion loosens as the graph grows, unlike that of
    :func:`compute_converged_pagerank`. ``edges_df`` is checkpointed first; if it is already
    checkpointed, pass its approximate row count as ``checkpointed_rows`` to skip that step.
    """
    metrics = {
        "change": F.expr("coalesce(sum(abs(pagerank - previous)), 0)"),
        "dangling_rank": F.expr("sum(if(is_dangling, pagerank, 0))"),
    }
    graph = _prepare_graph(edges_df, checkpointed_rows)
    num_accounts = max(graph.accounts, 1)
    ranks_df = graph.nodes.withColumn("pagerank", F.lit(1 / num_accounts))
    dangling_rank = graph.dangling / num_accounts
    with cached(graph.links):
        for iteration in range(1, max_iterations + 1):
            base_rank = (1 - DAMPING + DAMPING * dangling_rank) / num_accounts
            ranks_df, stats = measured(
                checkpoint, graph.step(ranks_df, base_rank), **metrics
            )
            if stats["change"] < num_accounts * TOLERANCE_PER_ACCOUNT:
                ranked_df = ranks_df.join(graph.nodes, "account_id").selectExpr(
                    *ACCOUNT_RANKS
                )
                return PageRankResult(
                    rebind_to_session(ranked_df, edges_df.sparkSession),
                    graph.size,
                    iteration,
                )
            dangling_rank = stats["dangling_rank"]
    raise NotConvergedError(
        f"PageRank did not settle within {max_iterations} iterations."
    )


def compute_converged_pagerank(
    edges_df: DataFrame, earlier: DataFrame, relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Compute each rank to within ``relative_error`` of the fixed point and flag new accounts.

    Warm-starts from the ``earlier`` ranks, which affects only the run time. Solves
    ``x = 1 + received(x)``, whose solution is unnormalized PageRank. This needs no global sum of
    dangling rank, so several steps can run in one Spark job.

    Each account tracks its propagated rank (``passed``) and its residual (``pending``). Only
    residuals above a tolerance are propagated, so converged accounts add nothing to the shuffle.
    The error in ``x`` satisfies the same equation with the residual in place of the 1, so bounding
    every residual by ``abs_tolerance`` bounds each relative error by the same value on any graph.
    That uses half the error budget; the other half allows a residual proportional to the rank.
    """
    graph = _prepare_graph(edges_df)
    initial_df = _warm_start(graph, earlier)
    propagation_graph, state_df = _PropagationGraph.of(graph, initial_df)
    abs_tolerance = relative_error / (4 * (1 + relative_error))
    rel_tolerance = _compute_convergence_threshold(graph.accounts, relative_error / 2)
    metrics = {
        "unsettled": F.expr(
            f"count_if(abs(pending) > {abs_tolerance}D + {rel_tolerance}D * passed * echo)"
        ),
        "total": F.expr("sum(passed * echo)"),
    }
    for _ in range(MAX_CHECKPOINTS):
        state_df, stats = measured(
            checkpoint, propagation_graph.settle(state_df, abs_tolerance / 2), **metrics
        )
        if not stats["unsettled"]:
            normalized_rank = (F.expr("passed * echo") / stats["total"]).alias(
                "pagerank"
            )
            ranked_df = state_df.select("node", normalized_rank).join(
                initial_df.drop("pagerank"), "node"
            )
            return rebind_to_session(
                ranked_df.selectExpr(*ACCOUNT_RANKS, "is_new"), edges_df.sparkSession
            )
    raise NotConvergedError(
        f"PageRank did not come within {relative_error} of its fixed point."
    )


def _warm_start(graph: _Graph, earlier: DataFrame) -> DataFrame:
    """Assign node IDs, rescale the ``earlier`` ranks to unnormalized ``x`` and flag new accounts."""
    nodes_df = graph.nodes.join(
        earlier.select("account_id", "pagerank"), "account_id", "left"
    )
    # Rows are partitioned by account, so sorting within partitions keeps IDs stable on task retries.
    node_cols = {
        "node": F.monotonically_increasing_id(),
        "is_new": F.col("pagerank").isNull(),
    }
    nodes_df, stats = measured(
        checkpoint,
        nodes_df.sortWithinPartitions("account_id").withColumns(node_cols),
        dangling_rank=F.expr("coalesce(sum(if(out_weight = 0, pagerank, 0)), 0)"),
    )
    scale = graph.accounts / (1 - DAMPING + DAMPING * stats["dangling_rank"])
    return nodes_df.withColumn(
        "pagerank", F.greatest(F.col("pagerank") * scale, F.lit(1.0))
    )


def _compute_convergence_threshold(num_accounts: int, relative_error: float) -> float:
    """Return the largest per-step relative change that still guarantees ``relative_error``.

    The error is the sum of all future deltas, none of which is a larger fraction of its rank.
    After ``horizon`` more steps, damping has also reduced the graph's total delta below that
    fraction of the minimum rank, and the remainder is a geometric series. Normalizing the ranks
    to sum to 1 can double the error.
    """
    horizon = math.log(max(num_accounts, 1) / (1 - DAMPING), 1 / DAMPING)
    return relative_error / (2 * (1 + relative_error) * (horizon + 1 / (1 - DAMPING)))
