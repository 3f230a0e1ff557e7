"""Test that minimum bin slack packing fills bins optimally and places each token exactly once."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    read_texts,
    unpack_token_ids,
    make_dirty_documents,
)
from txrisk.llm import packing, queries
from txrisk.llm.frames import save
from txrisk.llm.queries import BYTE_TOKENIZER
from txrisk.llm.tokenizer import BroadcastTokenizer

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def filled(pieces, group_col, offset_col):
    """Return the total piece length per group, asserting that pieces are contiguous from 0."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == end_offsets[piece[group_col]] and piece["length"] > 0
        )
        end_offsets[piece[group_col]] += piece["length"]
    return dict(end_offsets)


@settings(max_examples=200, deadline=None, database=None)
@given(histograms, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, size * count + 1, size) for size, count in available.items())
    )
    selected = packing.solve_subset_sum(available, capacity)
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_pattern_count_scales_with_sequence_length_not_corpus_size():
    counts = np.random.default_rng(0).integers(1, 10**12, 256).tolist()
    histogram = dict(enumerate(counts, start=1))
    used = Counter()
    patterns = list(packing.generate_packing_patterns(histogram, 256))
    for pattern, num_sequences in patterns:
        assert sum(pattern.elements()) <= 256
        used += {length: count * num_sequences for length, count in pattern.items()}
    assert used == histogram and len(patterns) < 3 * 256


def test_query_packs_each_token_once_with_little_padding(spark, small_dir):
    texts = read_texts(small_dir)
    token_ids = {
        doc_id: np.array(
            [*reference_token_ids(BYTE_TOKENIZER, texts[doc_id]), 0], "<u4"
        )
        for doc_id in texts
    }
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert filled(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = filled(pieces, "sequence_id", "offset")
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= 1024
    assert sorted(sizes.values())[1] >= 1020


def test_skewed_poorly_fitting_length_is_split_only_when_slack_is_limited(
    spark, as_if_large
):
    lengths = spark.range(300).selectExpr(
        "id AS doc_id", "if(id < 20, 4L, 16L) AS doc_tokens"
    )
    with_slack = packing.place_pieces(lengths, capacity=10, max_slack=10).collect()
    assert Counter(filled(with_slack, "sequence_id", "offset").values()) == {
        10: 300,
        6: 260,
    }
    without_slack = packing.place_pieces(lengths, capacity=10, max_slack=0).collect()
    assert Counter(filled(without_slack, "sequence_id", "offset").values()) == {10: 456}
    assert filled(with_slack, "doc_id", "start") == filled(
        without_slack, "doc_id", "start"
    )


def test_assembles_edge_case_documents_into_padded_sequences(spark):
    tokenizer = BroadcastTokenizer.load(spark, BYTE_TOKENIZER)
    pieces = save(
        packing.pack_documents(
            make_dirty_documents(spark, EDGE_CASE_TEXTS), tokenizer, 96, 0, max_slack=96
        )
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        by_document[piece.doc_id] += unpack_token_ids(piece.ids)
    expected = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert by_document == expected
    for piece in pieces.orderBy("offset").collect():
        by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    sequences = packing.assemble_sequences(pieces, 96, pad_id=50256).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in sequences} == {
        sequence_id: ids + [50256] * (0 if len(ids).bit_count() == 1 else 96 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }
