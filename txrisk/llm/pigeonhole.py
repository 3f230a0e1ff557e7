"""Exact Hamming-distance self-join of 64-bit fingerprints by the generalised pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within ``distance`` are then within the
threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
Thresholds are allocated per fingerprint to minimise the estimated candidate count.
Statistics only affect this allocation: every matching pair is found regardless of their accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.components import EDGES_SCHEMA, contract_to_stars
from txrisk.llm.frames import save
from txrisk.llm.tasks import Batches, map_partitions
from txrisk.operators.skew import Lookup

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
PROBE_COST = 4
BATCH_ROWS = 1 << 18
TILE_ROWS = 512


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    as_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def _project(bits: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


@lru_cache(maxsize=32)
def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.int64)


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable, size: int
) -> np.ndarray:
    """Sum ``count_fn(bit_matrix)``, a vector of length ``size``, over all fingerprint batches."""

    def count_bits(batches: Batches) -> Iterable[Sequence]:
        counts = (
            count_fn(_bit_matrix(batch["fingerprint"].to_numpy())) for batch in batches
        )
        sums = sum(counts, np.zeros(size))
        yield [np.flatnonzero(sums), sums[sums != 0]]

    partial_counts = map_partitions(fingerprints, count_bits, "cell long, n double")
    totals = np.zeros(size)
    for cell, total in partial_counts.groupBy("cell").sum("n").collect():
        totals[cell] = total
    return totals


def group_bits(
    cooccurrence: np.ndarray, n_rows: int, partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized partitions, keeping correlated bits together.

    ``cooccurrence[i, j]`` counts the rows with both bits set. Concentrating correlated bits in a
    few partitions keeps the others selective, and those get the larger thresholds.
    """
    means = cooccurrence.diagonal() / max(n_rows, 1)
    stds = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(
        cooccurrence / max(n_rows, 1) - np.outer(means, means)
    ) / np.outer(stds, stds)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(unassigned, partitions):
        group = []
        for _ in slots:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per row and partition using dynamic programming.

    ``costs[row, partition, units]`` is the cost of threshold ``units - 1``. The units allocated to
    a row sum to the last index, which is the distance plus one.
    """
    n_rows, n_partitions, n_choices = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for partition in range(1, n_partitions):
        total_costs = np.full((n_rows, n_choices, n_choices), np.inf)
        for units in range(n_choices):
            total_costs[:, units:, units] = (
                min_costs[:, : n_choices - units] + costs[:, partition, [units]]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    remaining = np.full(n_rows, n_choices - 1)
    allocations = []
    for best_units in reversed(backpointers):
        allocations.append(best_units[np.arange(n_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _split_segments(group: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / HISTOGRAM_BITS))


def _distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of rows at each exact Hamming distance from each segment value."""
    fractions = np.zeros((len(histogram), distance + 1))
    fractions[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(HISTOGRAM_BITS):
        fractions[:, 1:] += fractions[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return fractions


@dataclass(frozen=True)
class BitPartitioning:
    """The bit ``groups`` and the distance distributions used to estimate candidates per probe."""

    groups: Sequence[Sequence[int]]
    shares: Sequence[Sequence[np.ndarray]]
    rows: int
    distance: int

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, partitions: int
    ) -> BitPartitioning:
        """Group bits by co-occurrence, then build segment histograms for each group, using all rows."""
        n_rows = fingerprints.count()
        n_bins = 1 << HISTOGRAM_BITS

        def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
            return (bits.T.astype(float) @ bits.astype(float)).ravel()

        cooccurrence = _aggregate_counts(
            fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        groups = group_bits(cooccurrence, n_rows, partitions)
        segments = [segment for group in groups for segment in _split_segments(group)]

        def count_segment_values(bits: np.ndarray) -> np.ndarray:
            counts = [
                np.bincount(_project(bits, segment), minlength=n_bins)
                for segment in segments
            ]
            return np.concatenate(counts)

        histograms = _aggregate_counts(
            fingerprints, count_segment_values, len(segments) * n_bins
        ).reshape(-1, n_bins)
        tables = (
            _distance_distribution(histogram, distance) for histogram in histograms
        )
        tables_by_group = [
            [next(tables) for _ in _split_segments(group)] for group in groups
        ]
        return cls(groups, tables_by_group, n_rows, distance)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return estimated candidate counts plus probe costs, for :func:`allocate_thresholds`.

        Segments of a group are assumed independent, so their distance distributions are convolved.
        """
        radii = range(self.distance + 1)
        costs = np.zeros((len(bits), len(self.groups), len(radii) + 1))
        for group_idx, (group, tables) in enumerate(zip(self.groups, self.shares)):
            values = (_project(bits, segment) for segment in _split_segments(group))
            pmf, *other_pmfs = (table[value] for table, value in zip(tables, values))
            for other_pmf in other_pmfs:
                convolved = [
                    (pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(1)
                    for radius in radii
                ]
                pmf = np.column_stack(convolved)
            probe_counts = np.array([math.comb(len(group), radius) for radius in radii])
            costs[:, group_idx, 1:] = np.cumsum(
                self.rows * pmf + PROBE_COST * probe_counts, axis=1
            )
        return costs

    def postings(self, fingerprints: np.ndarray) -> Iterator[Sequence]:
        """Yield index entries and probes as ``bucket``, ``fingerprint`` and ``is_probe`` columns."""
        bits = _bit_matrix(fingerprints)
        thresholds = allocate_thresholds(self.costs(bits))
        for group_idx, group in enumerate(self.groups):
            buckets = _project(bits, group) | group_idx << FINGERPRINT_BITS // 2
            yield [buckets, fingerprints, np.zeros(len(buckets), bool)]
            for radius in set(thresholds[:, group_idx].tolist()) - {-1}:
                rows = np.flatnonzero(thresholds[:, group_idx] == radius)
                masks = _flip_masks(len(group), radius)
                for chunk in np.array_split(
                    rows, math.ceil(len(rows) * len(masks) / BATCH_ROWS)
                ):
                    probe_buckets = (buckets[chunk, None] ^ masks).ravel()
                    probe_fingerprints = fingerprints[chunk].repeat(len(masks))
                    yield [
                        probe_buckets,
                        probe_fingerprints,
                        np.ones(len(probe_buckets), bool),
                    ]


def _build_tiles(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Group ``probes`` and ``entries`` by bucket, splitting skewed buckets into a grid of tiles."""
    grid_sizes = postings.groupBy("bucket").agg(
        F.ceil(F.count_if("is_probe") / tile_rows).alias("height"),
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("width"),
    )
    grid_lookup = Lookup.stored(
        save(grid_sizes.filter("height > 1 OR width > 1")), ["bucket"]
    )
    with_grid_sizes = grid_lookup.attach(postings, "fingerprint").fillna(
        1, ["height", "width"]
    )
    row = "pmod(hash(fingerprint), height)"
    column = "pmod(hash(fingerprint), width)"
    row_tiles = f"sequence({row} * width, {row} * width + width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    tiled_postings = with_grid_sizes.filter("height > 0 AND width > 0").withColumn(
        "tile", F.expr(f"explode(if(is_probe, {row_tiles}, {column_tiles}))")
    )
    tiles = (
        tiled_postings.repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            F.expr("collect_list(if(is_probe, fingerprint, NULL)) AS probes"),
            F.expr("collect_list(if(is_probe, NULL, fingerprint)) AS entries"),
        )
    )
    return tiles.filter("array_max(probes) > array_min(entries)").select(
        "probes", "entries"
    )


def _verify_candidates(
    tiles: pa.RecordBatch, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each probe with its tile's entries in bounded chunks and yield the matching pairs."""
    probes, entries = (
        tiles[name].flatten().to_numpy() for name in ("probes", "entries")
    )
    tile_indices = tiles["probes"].value_parent_indices().to_numpy()
    bounds = tiles["entries"].offsets.to_numpy().astype(np.int64)
    entry_offsets = (bounds - bounds[0])[tile_indices]
    counts = np.diff(bounds)[tile_indices]
    pair_offsets = np.cumsum(counts) - counts
    chunk_starts = np.flatnonzero(np.diff(pair_offsets // BATCH_ROWS, prepend=-1))
    for chunk in (
        slice(*endpoints) for endpoints in pairwise([*chunk_starts, len(probes)])
    ):
        src = probes[chunk].repeat(counts[chunk])
        shifts = (
            entry_offsets[chunk] - pair_offsets[chunk] + pair_offsets[chunk.start]
        ).repeat(counts[chunk])
        dst = entries[shifts + np.arange(len(src))]
        within_distance = np.bitwise_count((src ^ dst).view(np.uint64)) <= distance
        is_edge = within_distance & (src > dst)
        yield src[is_edge], dst[is_edge]


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming ``distance``.

    ``fingerprints`` must be a materialised DataFrame of distinct ``fingerprint`` values. Each task
    contracts its verified edges to star graphs to avoid emitting every pair in a dense cluster.
    Three bit partitions suit up to about a billion fingerprints; above that, two yield fewer
    candidates.
    """
    if not (0 <= distance < FINGERPRINT_BITS and 2 <= partitions <= FINGERPRINT_BITS):
        raise InvalidInputError("distance must lie in 0..63 and partitions in 2..64.")
    fingerprints = fingerprints.select("fingerprint")
    partitioning = BitPartitioning.fit(fingerprints, distance, partitions)

    def generate_postings(batches: Batches) -> Iterable[Sequence]:
        for batch in batches:
            yield from partitioning.postings(batch["fingerprint"].to_numpy())

    def verify_and_contract(batches: Batches) -> Iterable[Sequence]:
        nodes = roots = np.empty(0, np.int64)
        for src, dst in (
            edges for tiles in batches for edges in _verify_candidates(tiles, distance)
        ):
            nodes, roots = contract_to_stars(
                np.append(nodes, src), np.append(roots, dst)
            )
            if len(nodes) > BATCH_ROWS:
                yield [nodes, roots]
                nodes = roots = np.empty(0, np.int64)
        yield [nodes, roots]

    # Each fingerprint expands to dozens of postings, so repartition while the data is still small.
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.repartition(shuffle_partitions, "fingerprint")
    postings = map_partitions(
        repartitioned,
        generate_postings,
        "bucket long, fingerprint long, is_probe boolean",
    )
    return map_partitions(
        _build_tiles(postings, tile_rows), verify_and_contract, EDGES_SCHEMA
    )
