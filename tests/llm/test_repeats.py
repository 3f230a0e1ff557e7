"""Test repeated-passage detection against brute-force sliding-window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, collect_by_key
from txrisk.llm import bwt, queries, repeats
from txrisk.llm.buffers import flatten, runs
from txrisk.llm.tasks import BATCH_BYTES


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force(texts, length):
    """Yield each document's ID, its UTF-8 bytes and a boolean mask of the bytes to remove."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for text in encoded.values() for window in sliding_windows(text, length)
    )
    for doc_id, text in encoded.items():
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                removed[start : start + length] = True
        yield doc_id, np.frombuffer(text, np.uint8), removed


def assert_matches_brute_force(result, texts, length):
    result = collect_by_key(result, "doc_id")
    assert result.keys() == texts.keys()
    for doc_id, data, removed in brute_force(texts, length):
        assert [tuple(span.values()) for span in result[doc_id]["spans"]] == list(
            zip(*runs(removed))
        )
        assert (result[doc_id]["n_bytes"], result[doc_id]["kept"]) == (
            len(data),
            data[~removed].tobytes(),
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=40), min_size=1, max_size=5), st.integers(1, 12)
)
def test_bwt_finds_exactly_the_repeated_windows(texts, length):
    encoded = [text.encode() for text in texts]
    counts = Counter(
        window for text in encoded for window in sliding_windows(text, length)
    )
    expected = [
        counts[text[i : i + length]] > 1 for text in encoded for i in range(len(text))
    ]
    assert (
        bwt.find_repeat_starts(*flatten(pa.array(encoded)), length).tolist() == expected
    )


def test_bounded_lcp_array_is_exact_below_limit():
    text = b"mississippimississauga\0"
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    exact_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    result = bwt.build_bounded_lcp_array(
        np.array([text[start - 1] for start in suffix_array]), 5
    )
    assert result[1:-1].tolist() == [min(value, 5) for value in exact_lcp]


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            len(data),
            removed.sum(),
            len(runs(removed)[0]),
            hashlib.sha256(data[~removed]).hexdigest(),
        )
        for doc_id, data, removed in brute_force(read_texts(small_dir), 400)
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


def test_handles_edge_cases_and_passages_at_length_threshold(spark):
    first, second, third = (
        generate_text(n, 120).encode().decode("ascii", "ignore") for n in (2, 3, 4)
    )
    texts = EDGE_CASE_TEXTS | {
        20: f"<{first[:400]}>",
        21: f"[{first[:400]}]",
        22: f"<{second[:399]}>",
        23: f"[{second[:399]}]",
        24: third[:250],
        25: third[250:500],
        26: third[:500],
        27: "b" * 400,
        28: "c" * 401,
    }
    assert_matches_brute_force(
        repeats.find_repeats(make_dirty_documents(spark, texts)), texts, 400
    )


def test_passage_in_many_contexts_is_split_down_to_single_windows(spark):
    passage = generate_text(7, 30)
    texts = {
        seed: f"{generate_text(seed % 90, 9)} {replace_random_words(passage, seed % 40, seed % 2)} {generate_text(seed % 70, 9)}"
        for seed in range(200)
    }
    texts |= {1000 + size: "-=" * size for size in range(10, 60)}
    texts |= {2000: texts[1], 2001: "z" * 3000}
    result = repeats.find_repeats(
        documents(spark, texts), min_length=48, shard_bytes=150
    )
    assert_matches_brute_force(result, texts, 48)


def test_finds_repeat_spanning_batch_boundary(spark):
    noise = random.Random(0).randbytes(BATCH_BYTES).hex()
    passage = generate_text(9, 100).encode().hex()
    start = BATCH_BYTES - 300
    texts = {1: f"{noise[: start - 1]}<{passage}>{noise[-5000:]}", 2: f"[{passage}]"}
    spans = repeats.find_repeats(documents(spark, texts)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(
        spans, [(1, start, start + len(passage)), (2, 1, 1 + len(passage))]
    )


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(8, 100)
    texts = {
        1: f"a é{passage}日 b",
        2: f"c ©{passage}旦 d",
        3: passage,
        4: None,
        5: "",
        6: "é",
    }
    cleaned = repeats.remove_repeats(documents(spark, texts))
    assert_rows_equal(cleaned, [(1, "a  b"), (2, "c  d"), (4, None), (5, ""), (6, "é")])


def test_short_passages_are_removed_only_if_they_reach_min_words(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    at_min = make_words("m", 51)
    below_min = make_words("f", 50)
    unspaced = "".join(map(chr, range(0x4E00, 0x4E90)))
    texts = {
        1: f"{at_min} a",
        2: f"b {at_min}",
        3: f"cx {below_min} yd",
        4: f"ex {below_min} yf",
        5: None,
        6: "",
    }
    texts |= {7: f"<{unspaced}>", 8: f"[{unspaced}]"}
    expected = texts | {1: " a", 2: "b ", 7: "<>", 8: "[]"}
    assert len(at_min) < 400
    assert_rows_equal(
        repeats.remove_repeats(documents(spark, texts), min_words=51), expected.items()
    )
