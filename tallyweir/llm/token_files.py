"""Store token ids as Parquet list columns, laid out for single-document lookups and metadata-only reads.

A token directory contains two tables. ``tokens`` has one row per document, sorted by ascending ``doc_id`` within and
across files. Token ids are dictionary- or delta-encoded, row group and page sizes are set explicitly, and page indexes
let a filter on ``doc_id`` skip non-matching pages. ``manifest`` has one row per file with its offset in the global
token stream. The manifest is written last, so a directory without one is incomplete.

Null document ids sort last. Rows with duplicate ids are all written, ordered by a hash of their text.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyweir.llm.batches import Batches, Kernel, flatten, map_batches, to_list_array
from tallyweir.llm.rows import sanitize_text
from tallyweir.llm.word_cache import WordCache, pre_tokenize
from tallyweir.operators.skew import compute_task_count
from tallyweir.sources import files

_ID_LIST_TYPE = pa.list_(pa.int32())
_SEPARATOR = "`"
_PROBE_TEXT = " Two  words,\tthen\n\nmore. Like a.b,c or ETC..., and A,. "
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MIN_TEXT_BYTES_PER_FILE = 1 << 20
_BROADCAST_MANIFEST_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Sizing and encoding settings for token files. Each file covers about ``text_bytes_per_file`` of input text."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    text_bytes_per_file: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 128 << 10
    rows_per_page: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return Spark's Parquet writer options. The v2 page format delta-encodes columns that use no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.rows_per_page),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
        }


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array([_ids(tokenizer, text) for text in texts], _ID_LIST_TYPE)


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode all words in one tokenizer call, with a separator after each word.

    Falls back to one call per word if any word produces the separator's token id.
    """
    ids = np.array(_ids(tokenizer, f" {_SEPARATOR} ".join([*words, ""])), np.int32)
    separator_idx = np.flatnonzero(ids == ids[-1])
    if len(separator_idx) != len(words):
        return _encode_each(tokenizer, words)
    return to_list_array(
        np.delete(ids, separator_idx),
        np.concatenate([[0], separator_idx - np.arange(len(words))]),
    )


def _build_word_kernel(tokenizer: Tokenizer) -> Kernel:
    """Build a kernel that encodes each distinct word once and caches the result.

    Words are split at whitespace, and at a period or comma that follows a letter.
    """
    can_split = np.zeros((256, 256), bool)
    cache = WordCache(partial(_encode_concatenated, tokenizer))
    can_split[:, ord(" ")] = can_split[
        np.ix_(list(string.ascii_letters.encode()), list(b".,"))
    ] = True

    def encode(texts: pa.Array) -> pa.Array:
        normalized_texts = [
            text.translate(_WHITESPACE_TO_SPACE)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return cache.encode(pre_tokenize(normalized_texts, can_split))

    return encode


def tokenizer_encoder_factory(tokenizer_path: str) -> Callable[[], Kernel]:
    """Return a factory for per-task kernels that encode texts to token ids, given a ``tokenizers`` JSON file.

    Special tokens, truncation and padding are disabled. If the tokenizer discards whitespace and splits on punctuation,
    each distinct word is encoded once per task, which is several times faster. Otherwise, full texts are encoded.
    """
    driver_tokenizer = Tokenizer.from_str(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    probes = [
        _PROBE_TEXT,
        *(
            token.content
            for token in driver_tokenizer.get_added_tokens_decoder().values()
        ),
    ]
    separator_is_single_token = len(_ids(driver_tokenizer, _SEPARATOR)) == 1
    use_word_cache = separator_is_single_token and _build_word_kernel(driver_tokenizer)(
        pa.array(probes)
    ) == _encode_each(driver_tokenizer, probes)
    tokenizer_json = driver_tokenizer.to_str()

    def create_kernel() -> Kernel:
        # Each task has a single core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return (
            _build_word_kernel(tokenizer)
            if use_word_cache
            else lambda texts: _encode_each(tokenizer, texts.to_pylist())
        )

    return create_kernel


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder_factory: Callable[[], Kernel],
    eos_token_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize the documents, append ``eos_token_id`` to each, and write them to a new token directory.

    Sorting happens before tokenization because the texts are smaller than their token ids.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    text_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    num_files = compute_task_count(
        spark, text_bytes, _MIN_TEXT_BYTES_PER_FILE, layout.text_bytes_per_file
    )
    texts_df = docs.select(
        F.col(key).alias("doc_id"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("tie"),
        F.monotonically_increasing_id().alias("repeat"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie"]
    sorted_df = texts_df.repartitionByRange(
        num_files, *sort_keys, "repeat"
    ).sortWithinPartitions(*sort_keys)

    def encode(batches: Batches) -> Batches:
        encoder, tokens_written = None, 0
        for batch in batches:
            encoder = encoder or encoder_factory()
            ids, offsets = flatten(encoder(batch["text"]))
            ids = np.insert(ids.to_numpy(), offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    token_schema = "part int, start_in_part long, n_tokens long, ids array<int>"
    tokens_df = map_batches(
        sorted_df.select("doc_id", sanitize_text("text").alias("text")),
        encode,
        token_schema,
        "doc_id",
    )
    tokens_df.write.options(**options).parquet(f"{path}/tokens")

    file_stats_df = (
        spark.read.schema(tokens_df.schema)
        .parquet(f"{path}/tokens")
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    file_stats_df.withColumn("part_start", part_start).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: ``part``, ``first_id``, ``last_id``, ``documents``, ``tokens`` and ``part_start``."""
    return spark.read.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token stream offset), ``n_tokens``, ``ids`` and ``part``.

    Filters on ``doc_id`` are pushed down to the page indexes, and token ids are only read if ``ids`` is selected.
    """
    part_offsets_df = read_manifest(spark, path).select("part", "part_start")
    if files.get_size_in_bytes(spark, f"{path}/manifest") <= _BROADCAST_MANIFEST_BYTES:
        part_offsets_df = F.broadcast(part_offsets_df)
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return (
        spark.read.parquet(f"{path}/tokens")
        .join(part_offsets_df, "part")
        .select("doc_id", start, "n_tokens", "ids", "part")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token range ``[start, end)`` as ``doc_id``, ``start`` and ``ids``, skipping files outside the range."""
    overlaps = (F.col("part_start") < end) & (
        F.col("part_start") + F.col("tokens") > start
    )
    first_part, last_part = (
        read_manifest(spark, path)
        .filter(overlaps)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    ids = F.slice(
        "ids",
        (slice_start - F.col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    in_range_df = read_tokens(spark, path).filter(
        F.col("part").between(first_part, last_part) & (slice_start < slice_end)
    )
    return in_range_df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))


def compute_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the token ids encoded as little-endian uint32."""
    passthrough_cols = [
        name for name in tokens_df.columns if name not in ("ids", "ids_crc32")
    ]

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = flatten(batch["ids"])
            ids = ids.to_numpy().astype("<u4")
            checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
            yield batch.select(passthrough_cols).append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return map_batches(tokens_df, add_checksums, "ids_crc32 long", *passthrough_cols)
