"""The transfer graph: nodes are accounts, and edges are weighted by USD volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import money_sum

HAS_BOTH_ACCOUNTS = "from_account IS NOT NULL AND to_account IS NOT NULL"


def aggregate_account_pairs(transfers: DataFrame) -> DataFrame:
    """Aggregate USD volume and transfer count per sender and receiver, including null accounts."""
    return aggregate_edges(
        transfers.selectExpr("*", "amount_usd AS total_amount", "1 AS transactions")
    )


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Build one edge per non-null sender and receiver, keeping self-loops and zero-weight edges."""
    return aggregate_account_pairs(transfers).filter(HAS_BOTH_ACCOUNTS)


def aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum amounts and counts across rows for the same edge, such as rows from multiple loads."""
    return edges.groupBy("from_account", "to_account").agg(
        money_sum("total_amount").alias("total_amount"),
        F.sum("transactions").alias("transactions"),
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Compute each account's USD-weighted in- and out-degree and its edge counts.

    ``out_weight`` sums only positive-weight outgoing edges, which propagate PageRank; an account
    with none is a dangling node. ``has_loop`` flags accounts with a self-loop.
    """
    endpoints = edges.selectExpr(
        "stack(2, from_account, true, to_account, false) AS (account_id, sends)",
        "total_amount",
        "from_account = to_account AS is_loop",
    )
    return endpoints.groupBy("account_id").agg(
        money_sum("total_amount", where="NOT sends").alias("in_degree"),
        money_sum("total_amount", where="sends").alias("out_degree"),
        F.count_if(~F.col("sends")).alias("in_edges"),
        F.count_if("sends").alias("out_edges"),
        money_sum("total_amount", where="sends AND total_amount > 0").alias(
            "out_weight"
        ),
        F.max("is_loop").alias("has_loop"),
    )


def summarize_graph(transfers: DataFrame) -> DataFrame:
    """Return one row of graph statistics and the count of transfers skipped for a null account."""
    skipped = transfers.filter(f"NOT ({HAS_BOTH_ACCOUNTS})").selectExpr(
        "true AS is_skipped"
    )
    nodes = compute_node_degrees(build_transfer_edges(transfers))
    return nodes.unionByName(skipped, allowMissingColumns=True).agg(
        F.count("account_id").alias("node_count"),
        F.zeroifnull(F.sum("out_edges")).alias("edge_count"),
        F.count_if("has_loop").alias("self_loop_count"),
        F.count_if(F.col("out_weight") == 0).alias("dangling_count"),
        money_sum("out_degree").alias("total_weight"),
        F.count("is_skipped").alias("skipped_rows"),
    )
