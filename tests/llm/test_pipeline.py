"""Test the corpus pipeline stages individually and end to end."""

from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    library_tokenizer,
    generate_text,
    read_texts,
    unpack_token_ids,
    make_dirty_documents,
)
from tests.support import collect_by_key
from txrisk.llm import queries


def test_pipeline_applies_each_filter_and_keeps_clean_documents(
    spark, medium_dir, tmp_path
):
    labels = queries.read_table(spark, medium_dir, "labels")
    base_texts = read_texts(medium_dir)
    clean_text = generate_text(1, 300)
    passage = generate_text(2, 90)
    words = generate_text(3, 400).split()
    # Synthetic cases: spam, a repeated line, a duplicate with new line breaks, a shared passage.
    injected_texts = {
        5001: clean_text,
        5002: "BUY!! NOW!! " * 80,
        5003: f"{generate_text(4, 200)}\n{clean_text} extra",
        5004: " ".join(words),
        5005: "\n".join(" ".join(words[i : i + 40]) for i in range(0, 400, 40)),
        5006: f"{generate_text(5, 150)}({passage}){generate_text(6, 150)}",
        5007: f"{generate_text(7, 150)}[{passage}]{generate_text(8, 150)}",
    }
    documents(spark, base_texts | injected_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("doc_id > 5000")
        .orderBy("start")
    )
    token_ids = defaultdict(list)
    for piece in pieces.collect():
        token_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    decode = library_tokenizer(queries.BYTE_TOKENIZER).decode
    assert {doc_id: decode(token_ids[doc_id][:-1]) for doc_id in token_ids} == {
        5001: clean_text,
        5003: generate_text(4, 200),
        5004: injected_texts[5004],
        5006: f"{generate_text(5, 150)}(){generate_text(6, 150)}",
        5007: f"{generate_text(7, 150)}[]{generate_text(8, 150)}",
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_extra_columns_on_edge_case_rows(
    spark, small_dir, as_if_large, name, stage
):
    docs = make_dirty_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result = stage(spark, docs, small_dir)
    assert result.dtypes == docs.dtypes
    rows = collect_by_key(result, "doc_id")
    assert (
        rows[11]["text"] == EDGE_CASE_TEXTS[11] and rows.keys() < EDGE_CASE_TEXTS.keys()
    ), name
    for row in rows.values():
        assert [row[column] for column in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, small_dir, name, stage):
    assert stage(spark, documents(spark, {}), small_dir).collect() == [], name
