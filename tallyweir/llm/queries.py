"""Queries that run each corpus operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Tokenizer files are looked up in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import (
    decontamination,
    exact_dedup,
    language,
    pieces,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tallyweir.sources import files
from tallyweir.sources.scratch import materialize, new_scratch_path
from tallyweir.sources.tables import read_with_inferred_schema, get_table_path

SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1

_MIN_BYTES_PER_TASK = 2 << 20

EXACT_DUPLICATES_SQL = r"""
WITH solid AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM solid
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file, which is read on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids give null and are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def piece_digests(tokenized_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of ``ids`` (space-separated) and ``decoded``."""
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a table of a few megabytes that Spark would otherwise process in one task."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    num_partitions = (
        files.get_size_in_bytes(spark, get_table_path(data_dir, "documents"))
        // _MIN_BYTES_PER_TASK
    )
    return (
        docs.repartition(num_partitions)
        if 1 < num_partitions <= spark.sparkContext.defaultParallelism
        else docs
    )


def _held_out_flag(is_held_out: Column) -> Column:
    return F.coalesce(is_held_out, F.lit(False)).alias("held_out")


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot by rendezvous hashing of its id, and its shard after adding one more."""
    content = F.coalesce("text", F.lit(""))
    size = (F.octet_length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    metadata_df = materialize(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", size, checksum
        ),
        "sizes",
    )
    scaled_out_shard = sharding.rendezvous_shard(
        "doc_id", sharding.equal_weights(num_shards + 1)
    ).alias("grown_shard")
    sharded_df = sharding.assign_shards(metadata_df, sharding.equal_weights(num_shards))
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard,
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and the decoded text."""
    model = pieces.load_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return piece_digests(
        pieces.encode_and_decode(_read_documents(spark, data_dir), model)
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the item and position of the strongest match."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as indexed WARC archives to the new directory ``output_dir``, and read the records back."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    warc.archive_pages(read_with_inferred_schema(spark, data_dir, "pages"), output_path)
    return warc.resolve_revisits(warc.read_records(spark, output_path))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to the new directory ``output_dir``, and read back their offsets and checksums."""
    output_path = output_dir or new_scratch_path(spark, "token-ids")
    encoder_factory = token_files.tokenizer_encoder_factory(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    token_files.write_tokens(
        read_with_inferred_schema(spark, data_dir, "documents"),
        output_path,
        encoder_factory,
        DOCUMENT_END_ID,
    )
    return token_files.compute_checksums(
        token_files.read_tokens(spark, output_path).drop("part")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    predictions_df = language.predict_language(
        docs, language.fit(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", _held_out_flag(is_held_out), "lang_pred", "score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find offending sentences, with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    scored_df = toxicity.score(
        docs,
        toxicity.fit(
            docs,
            read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out),
        ),
    )
    offending_count = F.size("offending").alias("offending_sentences")
    first_span_cols = [
        F.get("offending", 0)[field].alias(f"first_offending_{field}")
        for field in ("start", "end")
    ]
    return scored_df.select(
        "doc_id",
        _held_out_flag(is_held_out),
        "score",
        "predicted",
        offending_count,
        *first_span_cols,
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a network trained on three quarters of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    scored_df = quality.score(
        docs,
        quality.fit(
            docs,
            read_with_inferred_schema(spark, data_dir, "labels").filter(~is_held_out),
        ),
    )
    return scored_df.select("doc_id", _held_out_flag(is_held_out), "score", "predicted")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    dedup_df = exact_dedup.find_duplicates(_read_documents(spark, data_dir))
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
