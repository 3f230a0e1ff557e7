"""Queries that run each corpus operator with production parameters on exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (
    chunk_reuse,
    discriminant,
    line_dedup,
    packing,
    repeats,
    rules,
    simhash,
    token_files,
    warc,
)
from txrisk.llm.multi_index import MultiIndex
from txrisk.llm.tokenizer import BroadcastTokenizer
from txrisk.runtime import create_scratch_dir
from txrisk.sources import filesystem

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.7
LINE_SIMILARITY = 0.8
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the exported Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(
        filesystem.literal(filesystem.join(data_dir, f"{name}.parquet"))
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier on the training split and score all documents."""
    features = discriminant.extract_document_features(docs)
    return discriminant.fit(features, labels.filter(~is_held_out())).score(features)


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, returning each piece with its token ids and CRC32."""
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, BYTE_TOKENIZER)
    return packing.pack_documents(docs, tokenizer, SEQUENCE_TOKENS, end_id=0).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisits, and return the salvaged records."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    recovered = warc.salvage_archives(spark, archive_dir, payloads=False)
    return warc.resolve_revisits(recovered.records).drop("url", "payload")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quadratic discriminant fitted on 75% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return score_quality(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours by cosine similarity for embeddings whose id is a multiple of 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and hash each document's remaining text."""
    deduplicated = repeats.find_repeats(
        read_table(spark, sf_dir, "documents"), MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    return pack(read_table(spark, sf_dir, "documents")).drop("ids")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rule results and evaluate each document against the current policy."""
    results_dir = filesystem.join(create_scratch_dir(spark, "rules"), "ledger")
    rule_results = rules.write_rule_results(
        read_table(spark, sf_dir, "documents"), results_dir
    )
    return rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rules.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents, encoding shared chunks only once, and hash both outputs."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer = BroadcastTokenizer.load(spark, WORD_TOKENIZER)
    return chunk_reuse.encode_documents(docs, tokenizer, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids as compressed planes, then read back and checksum each document."""
    token_dir = create_scratch_dir(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_tokens(
        docs, BroadcastTokenizer.load(spark, WORD_TOKENIZER), token_dir, end_id=1
    )
    stored_tokens = token_files.read_tokens(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines with at least 80% word similarity to an earlier line in the corpus."""
    return line_dedup.find_repeated_lines(
        read_table(spark, sf_dir, "documents"), LINE_SIMILARITY
    )
