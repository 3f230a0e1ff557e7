"""Pack documents into training sequences using minimum bin slack.

Each document is split into full-length pieces and one remainder. The packing plan is built from a
histogram of piece lengths, whose size depends on the sequence capacity rather than the corpus size.
Each piece's position is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.llm.buffers import flatten
from txrisk.llm.frames import save, select_texts
from txrisk.llm.tasks import map_batches
from txrisk.llm.tokenizer import BroadcastTokenizer, pack_uint32_ids
from txrisk.operators.ordered import OrderedGroups, count_before
from txrisk.runtime import create_metadata_df

# Pieces of a given length with rank in [first_rank, end_rank) form contiguous groups of per_group.
# Groups start stride tokens apart, beginning at offset base in the concatenation of all sequences.
SLOTS_SCHEMA = dict.fromkeys(
    ("length", "first_rank", "end_rank", "base", "per_group", "stride"), "bigint"
)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity`` without exceeding it.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Copies are added in groups of
    1, 2, 4 and so on (binary splitting), longest first to save short pieces for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        remaining = min(available[length], capacity // length)
        group_size = 1
        while remaining:
            copies = min(group_size, remaining)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & capacity_mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, copies, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, sequence count)`` pairs that cover every piece in ``histogram``.

    A pattern is a multiset of lengths: the longest remaining piece plus the pieces that best fill
    the remaining capacity.
    """
    remaining = Counter(histogram)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - max(longest)
        )
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        remaining -= {
            length: copies * n_sequences for length, copies in pattern.items()
        }
        yield pattern, n_sequences


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[dict]:
    """Return the slot assignments for all pieces as ``SLOTS_SCHEMA`` rows.

    Pieces from patterns that exceed ``max_slack`` are concatenated after the packed sequences.
    """
    slots = []
    assigned = Counter()
    deferred = Counter()
    base = 0

    def add_slot(
        length: int, n_pieces: int, position: int, per_group: int, stride: int
    ) -> None:
        rank_range = assigned[length], assigned[length] + n_pieces
        slots.append(
            dict(zip(SLOTS_SCHEMA, (length, *rank_range, position, per_group, stride)))
        )
        assigned[length] += n_pieces

    for pattern, n_sequences in generate_packing_patterns(histogram, capacity):
        if capacity - sum(pattern.elements()) > max_slack:
            deferred += {
                length: copies * n_sequences for length, copies in pattern.items()
            }
            continue
        position = base
        for length, copies in pattern.items():
            add_slot(length, copies * n_sequences, position, copies, capacity)
            position += length * copies
        base += n_sequences * capacity
    for length, n_pieces in deferred.items():
        add_slot(length, n_pieces, base, 1, length)
        base += length * n_pieces
    return slots


def place_pieces(lengths: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    """Split documents into pieces based on ``doc_tokens`` and assign each piece to a sequence.

    Returns ``doc_id``, ``start``, ``length``, ``sequence_id`` and ``offset``.
    """
    starts = F.expr(f"explode(sequence(0L, doc_tokens - 1, {capacity}L))")
    pieces = lengths.withColumn("start", starts).selectExpr(
        "doc_id", "start", f"least(doc_tokens - start, {capacity}) AS length"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_metadata_df(
        lengths.sparkSession, plan_slots(histogram, capacity, max_slack), SLOTS_SCHEMA
    )
    by_length = OrderedGroups.of(
        pieces, ["length"], ["doc_id", "start"], sum(histogram.values())
    )
    ranked = by_length.accumulate(rank=count_before()).join(
        F.broadcast(slots), "length"
    )
    slot_rank = "(rank - first_rank)"
    positioned = ranked.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "doc_id",
        "start",
        "length",
        f"base + {slot_rank} div per_group * stride + {slot_rank} % per_group * length AS position",
    )
    head_length = f"least(length, {capacity} - position % {capacity})"
    split_expr = f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)"
    return (
        positioned.selectExpr("*", split_expr)
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"(position + skipped) div {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int,
    end_id: int,
    max_slack: int = 4,
) -> DataFrame:
    """Encode documents, append ``end_id`` to each and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset``. The last two start at 0
    and have no gaps. A remainder may be split once, but only if its best packing would waste more
    than ``max_slack`` tokens. Setting ``max_slack=capacity`` disables this splitting.

    Null or empty text is encoded as just ``end_id``. Pieces of equal length are placed in ``doc_id``
    order. Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns
    are ignored. Empty input produces an empty result.
    """
    tokenizer.require_id(end_id)
    if capacity < 1 or max_slack < 0:
        raise InvalidInputError("capacity must be positive and max_slack not negative.")
    dtype = tokenizer.dtype

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        encoded = tokenizer.encoder().encode(batch["text"], end_id)
        return [
            batch["doc_id"],
            np.diff(flatten(encoded)[1]) // dtype.itemsize,
            encoded,
        ]

    def split_into_pieces(batch: pa.RecordBatch) -> Sequence:
        start, length, sequence_id, offset = batch["pieces"].flatten().flatten()
        parent_docs = batch.select(["doc_id", "doc_tokens"]).take(
            batch["pieces"].value_parent_indices()
        )
        bounds = np.cumsum(np.insert(length.to_numpy(), 0, 0))
        ids = pack_uint32_ids(flatten(batch["ids"])[0].view(dtype), bounds)
        return [
            parent_docs["doc_id"],
            start,
            length,
            ids,
            parent_docs["doc_tokens"],
            sequence_id,
            offset,
        ]

    schema = "doc_id long, doc_tokens long, ids binary"
    encoded = save(map_batches(select_texts(docs), encode_batch, schema))
    placements = place_pieces(encoded.drop("ids"), capacity, max_slack)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset"))
    )
    return map_batches(
        encoded.join(
            placements.groupBy("doc_id").agg(sorted_pieces.alias("pieces")), "doc_id"
        ),
        split_into_pieces,
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, their ``offsets`` and the padded ``ids``.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )
