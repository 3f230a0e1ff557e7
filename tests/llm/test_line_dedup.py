"""Test the line-level set-similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, get_physical_plan
from txrisk.llm import line_dedup, queries


def brute_force(texts, similarity="0.8"):
    numerator, denominator = Fraction(similarity).as_integer_ratio()
    seen = set()
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        for line_idx, line in enumerate(lines):
            if words := frozenset(re.findall(r"[^\x20\x09-\x0D]+", line)):
                if any(
                    denominator * len(words & other) >= numerator * len(words | other)
                    for other in seen
                ):
                    removed.append(line_idx)
                seen.add(words)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        yield doc_id, len(lines), len(removed), removed, deduped_text


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    result = queries.repeated_lines(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_rows_equal(result, brute_force(read_texts(small_dir)))


def test_frequency_table_is_not_copied_into_each_row(spark, small_dir):
    lines = line_dedup._distinct_lines(
        queries.read_table(spark, small_dir, "documents")
    )
    assert "AS levels" not in get_physical_plan(
        line_dedup._build_sketches(lines, Fraction(4, 5), 8)
    )


def test_lines_differing_only_in_whitespace_are_duplicates(spark):
    texts = {1: "a b\n\t\r\n c  d ", 2: "a\tb\na b\r\n\t\r\n c  e \nd\fc"}
    result = line_dedup.find_repeated_lines(
        documents(spark, texts), 0.5, counter_bits=8
    )
    assert_rows_equal(
        result, [(1, 3, 0, [], texts[1]), (2, 5, 3, [0, 1, 4], "\t\r\n c  e ")]
    )


def test_handles_edge_cases_exact_threshold_and_large_group(spark, as_if_large):
    texts = EDGE_CASE_TEXTS | {
        20: "p q r s\n\np q r s t\n\np q r\np q r s t u\ns\tr  q p p",
        21: generate_text(9, 3000),
        22: replace_random_words(generate_text(9, 3000), 1, 100),
        **{
            100 + seed: replace_random_words(generate_text(6, 14), seed, 1 + seed % 2)
            for seed in range(300)
        },
    }
    expected = list(brute_force(texts))
    assert (20, 7, 3, [2, 5, 6], "p q r s\n\n\np q r") in expected
    assert_rows_equal(
        line_dedup.find_repeated_lines(
            make_dirty_documents(spark, texts), counter_bits=12
        ),
        expected,
    )


@pytest.mark.parametrize("similarity, bits", [("0.8", 3), ("0.55", 10)])
def test_finds_all_matches_in_small_vocabulary_regardless_of_counter_bits(
    spark, similarity, bits
):
    rng = random.Random(bits)

    def generate_line():
        return " ".join(
            rng.choices("abcdefghijklmnopqrstuvwx", range(24), k=rng.randint(1, 22))
        )

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(6)) for doc_id in range(120)
    }
    result = line_dedup.find_repeated_lines(
        documents(spark, texts), float(similarity), bits
    )
    assert_rows_equal(result, brute_force(texts, similarity))


def test_hashes_are_deduplicated_outside_interpreted_functions(spark):
    lines = line_dedup._distinct_lines(documents(spark, {1: "a b  a c d e f b"}))
    sketches = line_dedup._build_sketches(lines, Fraction(4, 5), 8)
    assert re.search(r", array_remove\(array_distinct\(", get_physical_plan(sketches))
    assert get_physical_plan(sketches).count("array_distinct(") == 1
    assert_rows_equal(sketches.selectExpr("size", "size(prefix) AS length"), [(6, 2)])


@pytest.mark.parametrize("similarity", ["0.8", "0.5", "1"])
def test_lines_of_different_lengths_match_at_prefix_boundary(spark, similarity):
    texts = {}
    for doc_id, (num_shared, *unique_sizes) in enumerate(
        product((1, 4, 8, 16, 36), range(10), range(10))
    ):
        texts[doc_id] = "\n".join(
            " ".join(
                f"{doc_id}-{line_idx if n < size else ''}-{n - size}"
                for n in range(size + num_shared)
            )
            for line_idx, size in enumerate(unique_sizes)
        )
    result = line_dedup.find_repeated_lines(
        documents(spark, texts), float(similarity), 18
    )
    assert_rows_equal(result, brute_force(texts, similarity))
