"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and the centroid pair identifies its
cell (Babenko and Lempitsky, "The Inverted Multi-Index", 2012). A query probes cells in order of
summed distance until it has enough candidates, then reranks them by exact cosine similarity. The
candidate count is calibrated against brute-force search, so recall holds for any data distribution.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.frames import deduplicate_by_key, save
from txrisk.llm.tasks import Batches, rows_to_columns, map_batches, map_partitions

MAX_CENTROIDS = 256
KMEANS_ITERATIONS = 12
BLOCK_VALUES = 1 << 18
TILE_QUERIES = 256
ROUNDING_TOLERANCE = 1e-9
VECTORS_SCHEMA = "vec_id long, vector array<double>"
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, cell int, score double"


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of doubles for each ``embedding`` that can be normalised.

    Drops rows with a null id and vectors that are null, zero or have a null or non-finite element.
    Deduplicates by id, keeping the greatest vector. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector)
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(
        squared_norm.between(sys.float_info.min, sys.float_info.max)
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "vector")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def _normalize_and_split(vectors: pa.Array) -> list[np.ndarray]:
    matrix = _to_matrix(vectors)
    return np.array_split(matrix / _norms(matrix)[:, None], 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting a per-point constant that does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    points = np.unique(points, axis=0) if points.size else points[:1]
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        labels = _distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids


def _sample_vectors(vectors: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` vectors by id hash, filtering first to keep the sort small."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
    return (
        vectors.filter(id_hash < 2 * max_rows / total_rows)
        .orderBy(id_hash, "vec_id")
        .limit(max_rows)
    )


def nearest_cells(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Lazily yield cell ids ``i * len(second) + j`` by ascending ``first[i] + second[j]``."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_dists = first[rows].tolist()
    column_dists = second[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _rerank(
    queries: pa.StructArray, entries: pa.StructArray, k: int
) -> Iterator[tuple]:
    """Yield each query's top ``k`` entries from its probed ``cells`` (all cells if null)."""
    ids = entries.field("vec_id").to_numpy()
    cells = entries.field("cell").to_numpy()
    vectors = _to_matrix(entries.field("vector"))
    query_vectors = _to_matrix(queries.field("vector"))
    norms = _norms(vectors)
    query_norms = _norms(query_vectors)
    query_ids = queries.field("vec_id").to_numpy()
    unique_cells = np.unique(cells)
    probe_lists = (
        probes.values if probes.is_valid else unique_cells
        for probes in queries.field("cells")
    )
    probe_mask = np.array(
        [np.isin(unique_cells, probes, kind="table") for probes in probe_lists]
    )
    dot_products = np.full((len(query_vectors), len(ids)), -np.inf)
    for cell, query_mask in zip(unique_cells, probe_mask.T):
        query_rows = np.flatnonzero(query_mask)
        entry_rows = np.flatnonzero(cells == cell)
        dot_products[np.ix_(query_rows, entry_rows)] = (
            query_vectors[query_rows] @ vectors[entry_rows].T
        )
    for query_id, vector, norm, products in zip(
        query_ids, query_vectors, query_norms, dot_products
    ):
        cosines = np.where(ids == query_id, -np.inf, products / (norms * norm))
        cutoff = np.partition(cosines, -k)[-k] if k < len(ids) else -np.inf
        # Matrix multiplication can round identical vectors differently, so rescore row by row.
        shortlist = np.flatnonzero(cosines > cutoff - ROUNDING_TOLERANCE)
        scores = (vectors[shortlist] * vector).sum(axis=1) / (norms[shortlist] * norm)
        for idx in np.lexsort((ids[shortlist], -scores))[:k]:
            yield query_id, ids[shortlist[idx]], cells[shortlist[idx]], scores[idx]


@dataclass(frozen=True)
class CellLayout:
    """The two ``codebooks``, the entry count per cell, and the mapping from cells to blocks.

    Adjacent cells share a block of about ``block_rows`` entries. Larger cells are split across
    several blocks by a hash of the entry id.
    """

    codebooks: Sequence[np.ndarray]
    counts: np.ndarray
    block_rows: int

    def distances(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return the vector-to-centroid distance matrix for each half."""
        return [
            _distances(*pair)
            for pair in zip(_normalize_and_split(vectors), self.codebooks)
        ]

    def blocks(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block id and the block count for each of ``cells``."""
        offsets = (np.cumsum(self.counts) - self.counts)[cells]
        return offsets // self.block_rows, -(-self.counts[cells] // self.block_rows)

    def route(
        self, first: np.ndarray, second: np.ndarray, n_candidates: int
    ) -> Iterator[tuple]:
        """Return the nearest cells that together hold ``n_candidates`` entries, grouped by block."""
        probed_cells = []
        for cell in nearest_cells(first, second):
            probed_cells.append(cell)
            if (n_candidates := n_candidates - self.counts.item(cell)) <= 0:
                break
        cells = np.sort(probed_cells)
        starts, spans = self.blocks(cells)
        blocks = (starts - np.cumsum(spans) + spans).repeat(spans) + np.arange(
            spans.sum()
        )
        boundaries = np.flatnonzero(np.diff(blocks, prepend=-1))
        return zip(
            blocks[boundaries],
            np.split(cells.repeat(spans).astype(np.int32), boundaries[1:]),
        )


@dataclass(frozen=True)
class MultiIndex:
    """An index of materialised ``entries`` (``vec_id``, ``vector``, ``cell``) of one ``dimension``."""

    entries: DataFrame
    dimension: int
    cells: CellLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 16_384,
        block_values: int = BLOCK_VALUES,
    ) -> MultiIndex:
        """Fit codebooks on at most ``sample_rows`` vectors and index all valid vectors.

        See :func:`select_valid_vectors`. Cosine similarity requires equal dimensions, so only
        vectors of the most common dimension are indexed. An empty index returns no results.
        """
        vectors = select_valid_vectors(embeddings)
        dimension_counts = vectors.groupBy(F.size("vector").alias("dimension")).count()
        dimension, n_rows = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        if not n_rows:
            return cls(
                vectors.withColumn("cell", F.lit(0)),
                0,
                CellLayout([], np.zeros(0, np.int64), 1),
            )
        vectors = vectors.filter(F.size("vector") == dimension)
        sample = (
            _sample_vectors(vectors, sample_rows, n_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        n_centroids = min(math.ceil(math.sqrt(n_rows) / 4), MAX_CENTROIDS)
        codebooks = [
            _fit_kmeans(half, n_centroids) for half in _normalize_and_split(sample)
        ]

        def assign_cells(batch: pa.RecordBatch) -> Sequence:
            halves = zip(_normalize_and_split(batch["vector"]), codebooks)
            first, second = (_distances(*pair).argmin(axis=1) for pair in halves)
            return [*batch.columns, first * len(codebooks[1]) + second]

        entries = save(
            map_batches(vectors, assign_cells, f"{VECTORS_SCHEMA}, cell int")
        )
        counts = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
        for cell, count in entries.groupBy("cell").count().collect():
            counts[cell] = count
        return cls(
            entries,
            dimension,
            CellLayout(codebooks, counts, max(block_values // dimension, 1)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        calibration_queries: int = 256,
    ) -> DataFrame:
        """Return the top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        ``queries`` uses the embeddings schema; invalid or wrong-dimension queries return no rows.
        Self-matches are excluded and ties go to the smaller id. With ``k`` or fewer candidates,
        all are returned. Each query scans as many entries as a sample of ``calibration_queries``
        queries needs to reach the target ``recall``.
        """
        if k < 1 or not 0 < recall <= 1:
            raise InvalidInputError("k must be positive and recall lie in (0, 1].")
        queries = save(
            select_valid_vectors(queries).filter(F.size("vector") == self.dimension)
        )
        n_queries, layout, n_candidates = queries.count(), self.cells, k + 1
        if n_queries:
            sample = _sample_vectors(queries, calibration_queries, n_queries)
            n_candidates = max(
                n_candidates, self._entries_needed(save(sample), k, recall)
            )

        def route_queries(batches: Batches) -> Iterable[Sequence]:
            for batch in batches:
                for row, distances in enumerate(
                    zip(*layout.distances(batch["vector"]))
                ):
                    blocks, probed_cells = zip(*layout.route(*distances, n_candidates))
                    yield [
                        *batch.take([row] * len(blocks)).columns,
                        list(blocks),
                        list(probed_cells),
                    ]

        schema = f"{VECTORS_SCHEMA}, block long, cells array<int>"
        n_groups = max(math.ceil(n_queries / TILE_QUERIES), 1)
        routed_queries = map_partitions(
            queries.repartition(n_groups), route_queries, schema
        )
        return self._nearest(routed_queries, n_groups, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _entries_needed(self, sample: DataFrame, k: int, recall: float) -> int:
        """Estimate the candidate count needed for ``recall`` by brute-force search on ``sample``."""
        last_block = int(self.cells.counts.sum()) // self.cells.block_rows
        exhaustive_queries = sample.selectExpr(
            "*",
            f"explode(sequence(0L, {last_block})) AS block",
            "CAST(NULL AS array<int>) AS cells",
        )
        batch = sample.toArrow().combine_chunks().to_batches()[0]
        distance_pairs = zip(*self.cells.distances(batch["vector"]))
        distances_by_query = dict(zip(batch["vec_id"].to_pylist(), distance_pairs))
        scan_depths, counts = [], self.cells.counts
        for neighbour in self._nearest(
            exhaustive_queries, math.ceil(len(batch) / TILE_QUERIES), k
        ).collect():
            cell_dists = np.add.outer(*distances_by_query[neighbour.query_id]).ravel()
            n_scanned = counts[
                cell_dists <= cell_dists[neighbour.cell] + ROUNDING_TOLERANCE
            ].sum()
            scan_depths.append(n_scanned - counts[neighbour.cell] + 1)
        return int(np.quantile(scan_depths or [0], recall, method="higher"))

    def _nearest(self, routed_queries: DataFrame, n_groups: int, k: int) -> DataFrame:
        """Rerank each (block, query group) tile and merge the results into a top ``k`` per query."""
        layout = self.cells

        def assign_blocks(batch: pa.RecordBatch) -> Sequence:
            starts, spans = layout.blocks(batch["cell"].to_numpy())
            return [*batch.columns[:-1], starts + batch["draw"].to_numpy() % spans]

        def rerank_tiles(batches: Batches) -> Iterable[Sequence]:
            for batch in batches:
                for queries, entries in zip(batch["queries"], batch["entries"]):
                    yield rows_to_columns(_rerank(queries.values, entries.values, k))

        salted_entries = self.entries.withColumn("draw", F.xxhash64("vec_id", "cell"))
        block_entries = map_batches(
            salted_entries, assign_blocks, f"{VECTORS_SCHEMA}, cell int, block long"
        )
        entries_agg = F.expr("collect_list((vec_id, vector, cell)) AS entries")
        blocks = block_entries.groupBy("block").agg(entries_agg)
        query_groups = routed_queries.groupBy(
            "block", F.pmod(F.hash("vec_id"), F.lit(n_groups))
        ).agg(F.expr("collect_list((vec_id, vector, cells)) AS queries"))
        tiles = query_groups.join(blocks.hint("merge"), "block").select(
            "queries", "entries"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        candidates = map_partitions(tiles, rerank_tiles, NEIGHBOURS_SCHEMA)
        return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
