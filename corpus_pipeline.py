"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of exported tables.
All but the last preserve the input schema, recomputing ``n_chars`` when the text changes. Every
stage treats null text as empty, drops rows with a null ``doc_id``, deduplicates on ``doc_id`` by
keeping the row whose text sorts last, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import line_dedup, queries, repeats, simhash
from txrisk.llm.frames import exclude_documents
from txrisk.runtime import create_scratch_dir, scratch_scope
from txrisk.session import build_session
from txrisk.sources import filesystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    scores = queries.score_quality(docs, queries.read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores.filter(F.col("score") < queries.MIN_QUALITY))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that contain only such lines."""
    return line_dedup.remove_repeated_lines(docs, queries.LINE_SIMILARITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages (400+ bytes or over 50 words) and drop documents this empties."""
    return repeats.remove_repeats(
        docs, queries.MIN_REPEAT_BYTES, queries.MIN_REPEAT_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a position in a training sequence."""
    return queries.pack(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the exported documents and return the packed pieces.

    Each stage's output is written as Parquet to the shared scratch directory and read back by the
    next stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(
                filesystem.join(scratch_dir, f"{name}.parquet")
            )
        docs = queries.read_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed pieces."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
