"""Corpus pipeline: language filtering, exact and near deduplication, decontamination, SentencePiece tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. All but the last preserve
the ``documents`` schema. The first stage drops null texts and texts without letters, duplicate rows are reduced to
one, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm import decontamination, exact_dedup, language, pieces, simhash
from tallyweir.llm.queries import PIECE_MODEL, in_fold, piece_digests, tokenizer_path
from tallyweir.sources.scratch import materialize_with_cleanup
from tallyweir.sources.tables import read_with_inferred_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 40%."""
    return language.filter_by_language_score(
        docs, language.fit(docs.filter(~in_fold(4, 2)))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and digests of the ids and the decoded text."""
    return piece_digests(
        pieces.encode_and_decode(docs, pieces.load_model(tokenizer_path(PIECE_MODEL))),
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
