"""Test encoding, chunk reuse and token files against the library tokenizer run on full texts."""

import hashlib
import json
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    read_texts,
    unpack_token_ids,
    make_dirty_documents,
)
from tests.support import to_sorted_tuples, assert_rows_equal, collect_by_key
from txrisk.errors import InvalidInputError, VerificationError
from txrisk.llm import chunk_reuse, queries, token_files
from txrisk.llm.buffers import flatten
from txrisk.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from txrisk.llm.tokenizer import WORD_END, Encoder, BroadcastTokenizer, word_end_mask
from txrisk.session import settings as session_settings

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r'.,!<|>aZ1×ßÉÿİΣ́  \x85\x1c日😀",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map(
    "".join
)


@cache
def encoder_of(tokenizer_name):
    return Encoder(library_tokenizer(tokenizer_name).to_str())


def encode_from_chunks(encoder, text):
    """Build the token IDs of ``text`` from pre-encoded chunks, treating every chunk as shared."""
    data = text.encode()
    bounds = chunk_reuse.find_chunk_boundaries(*flatten(pa.array([data])), 24).tolist()
    encoded_chunks = [
        (start, end, encoder.encode_one(data[start:end]))
        for start, end in pairwise(bounds)
    ]
    chunked_text = chunk_reuse.ChunkedText(data, encoded_chunks)
    parts = [
        encoder.encode_one(data[start:end]) for start, end, _ in chunked_text.parts
    ]
    return np.frombuffer(chunked_text.join(encoder, parts), encoder.dtype).tolist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.sampled_from(TOKENIZERS), st.lists(edge_case_texts, max_size=4))
def test_word_and_chunk_encoding_match_full_text_encoding(name, texts):
    encoder, joined = encoder_of(name), "".join(texts)
    ids, offsets = encoder.unpack(encoder.encode(pa.array(texts, pa.string())))
    expected = [reference_token_ids(name, text) for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encode_from_chunks(encoder, joined) == reference_token_ids(name, joined)
    word_ends = [match.start() for match in WORD_END.finditer(joined.encode())]
    assert np.flatnonzero(word_end_mask(joined.encode())).tolist() == word_ends


def test_chunk_boundaries_are_repaired_when_tokenizer_does_not_split_on_words():
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    config["normalizer"] = {"type": "Prepend", "prepend": "^"}
    config["pre_tokenizer"]["use_regex"] = False
    text = generate_text(1, 300)
    config_json = json.dumps(config)
    assert (
        encode_from_chunks(Encoder(config_json), text)
        == Tokenizer.from_str(config_json).encode(text).ids
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_reuses_shared_chunks_without_changing_token_ids(spark, name):
    shared_text = generate_text(3, 600)
    texts = EDGE_CASE_TEXTS | {
        20 + n: f"{generate_text(n, n)} {replace_random_words(shared_text, n)}"
        for n in range(9)
    }
    tokenizer = BroadcastTokenizer.load(spark, name)
    encoded = chunk_reuse.encode_documents(
        make_dirty_documents(spark, texts), tokenizer, chunk_bytes=100
    )
    result = collect_by_key(encoded, "doc_id")
    expected = {
        doc_id: reference_token_ids(name, text) for doc_id, text in texts.items()
    }
    assert {
        doc_id: unpack_token_ids(row["ids"]) for doc_id, row in result.items()
    } == expected
    assert (
        result[25]["reused_bytes"] > 0.7 * len(shared_text)
        and result[11]["reused_bytes"] == 0
    )
    decoded = library_tokenizer(name).decode_batch(list(expected.values()), False)
    assert_rows_equal(
        chunk_reuse.decode_documents(encoded, tokenizer), zip(texts, decoded)
    )


def test_query_checksums_match_library_tokenizer(spark, small_dir):
    texts = read_texts(small_dir)
    decode = library_tokenizer(WORD_TOKENIZER).decode
    expected_bpe_rows = []
    expected_file_rows = []
    start = 0
    for doc_id in sorted(texts):
        ids = reference_token_ids(WORD_TOKENIZER, texts[doc_id])
        payloads = np.array(ids, "<u4"), decode(ids, skip_special_tokens=False).encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected_bpe_rows.append((doc_id, len(ids), *digests))
        expected_file_rows.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert_rows_equal(
        queries.bpe_round_trip(spark, small_dir).drop("reused_bytes"), expected_bpe_rows
    )
    assert_rows_equal(
        queries.token_file_round_trip(spark, small_dir), expected_file_rows
    )


@pytest.mark.parametrize("planes", ["bit", "byte"])
def test_token_files_store_documents_in_doc_id_order(spark, tmp_path, planes):
    tokenizer = BroadcastTokenizer.load(spark, BYTE_TOKENIZER)
    docs = make_dirty_documents(spark, EDGE_CASE_TEXTS)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = token_files.write_tokens(
            docs, tokenizer, str(tmp_path), 50256, planes, 1001
        )
    assert manifest.count() > 1
    expected = [
        [*reference_token_ids(BYTE_TOKENIZER, EDGE_CASE_TEXTS[doc_id]), 50256]
        for doc_id in sorted(EDGE_CASE_TEXTS)
    ]
    lengths = list(map(len, expected))
    result = to_sorted_tuples(token_files.read_tokens(spark, str(tmp_path)))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in result] == list(
        zip(sorted(EDGE_CASE_TEXTS), accumulate(lengths, initial=0), lengths, expected)
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_chunk_index_supports_random_access_and_detects_corruption(plane_bits):
    ids = np.random.default_rng(0).integers(2**32, size=1003)
    stream = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(
        stream, token_files.Layout(4, plane_bits, 100), level=1
    )
    writer.add(np.array([7, 9]), ids, np.array([0, 3, 1003]))
    writer.finish()
    content = bytearray(stream.getvalue())
    # Simulate corruption by flipping one byte in the first chunk, then one in the index.
    content[15] ^= 0xFF
    token_file = token_files.TokenFile(pa.BufferReader(content))
    assert token_file.ids(199, 1003).tolist() == ids[199:].tolist()
    with pytest.raises(VerificationError, match="Chunk 0"):
        token_file.ids(0, 1)
    content[-60] ^= 0xFF
    with pytest.raises(VerificationError, match="index"):
        token_files.TokenFile(pa.BufferReader(content))


def test_handles_empty_input_and_rejects_unknown_end_id(spark, tmp_path):
    tokenizer = BroadcastTokenizer.load(spark, WORD_TOKENIZER)
    empty_df = documents(spark, {})
    assert chunk_reuse.encode_documents(empty_df, tokenizer).collect() == []
    with pytest.raises(InvalidInputError, match="no id 70000"):
        token_files.write_tokens(empty_df, tokenizer, str(tmp_path), end_id=70_000)
    token_files.write_tokens(empty_df, tokenizer, str(tmp_path), end_id=1)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
