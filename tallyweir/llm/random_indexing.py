"""Random-indexing word vectors (Kanerva et al. 2000) and per-document pooling.

Each word has a sparse *index vector* with a few +1 and -1 entries derived from its hash. A word's *context vector* is
the sum of its neighbours' index vectors across all documents. Case is preserved and punctuation is treated as words,
since both are strong quality signals. The most frequent words, counted over deduplicated texts, each get their own
context vector. Out-of-vocabulary words share one per hash bucket, so model size is independent of corpus size.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import Batches, map_batches
from tallyweir.llm.rows import sanitize_text
from tallyweir.llm.words import mix64, split_words
from tallyweir.sources.scratch import materialize_lookup, scratch_scope

_NONZERO_ENTRIES = 4
_WORDS_PER_BATCH = 1 << 14
_COUNTS_PER_FLUSH = 1 << 21


class WordVectors(NamedTuple):
    """The vocabulary's word hashes, and one unit vector per word followed by one per out-of-vocabulary bucket."""

    words: np.ndarray
    vectors: np.ndarray


def index_vector_entries(
    hashes: np.ndarray, dimensions: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the dimension and sign of each non-zero entry in the words' index vectors."""
    parts = np.ascontiguousarray(hashes).view("<u2").reshape(-1, _NONZERO_ENTRIES).T
    return [((part >> 1) % dimensions, (part & 1) * 2.0 - 1) for part in parts]


def _lookup_vocabulary_indices(
    hashes: np.ndarray, vocabulary: pd.Index, num_buckets: int
) -> np.ndarray:
    """Return each word's vocabulary index. Out-of-vocabulary words map to hash buckets indexed after the vocabulary."""
    indices = vocabulary.get_indexer(hashes)
    oov_positions = np.flatnonzero(indices < 0)
    indices[oov_positions] = len(vocabulary) + mix64(hashes[oov_positions]) % np.uint64(
        num_buckets
    )
    return indices


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Return the distinct texts. Duplicates are found by hash, so when there are few, unique texts avoid a shuffle."""
    hashed_df = texts_df.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes_df = materialize_lookup(
        hashed_df.groupBy("hash").count().where("count > 1").select("hash"),
        "copied-texts",
    )
    deduplicated_df = (
        hashed_df.join(duplicate_hashes_df, "hash", "left_semi")
        .select("text")
        .distinct()
    )
    return (
        hashed_df.join(duplicate_hashes_df, "hash", "left_anti")
        .select("text")
        .union(deduplicated_df)
    )


def _count_words(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pd.Series]) -> pa.RecordBatch:
        counts = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
        return pa.record_batch(
            {"word": counts.index.to_numpy(), "count": counts.to_numpy()}
        )

    buffer = []
    for batch in batches:
        hashes = split_words(batch["text"], verbatim=True).hashes
        buffer.append(pd.Series(hashes.view(np.int64)).value_counts(sort=False))
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def compute_context_vectors(
    texts_df: DataFrame,
    vocabulary: np.ndarray,
    dimensions: int,
    window_size: int,
    num_buckets: int = 1,
) -> np.ndarray:
    """Compute context vectors for the vocabulary and hash buckets. Each task pre-aggregates to reduce the shuffle."""
    shape = (len(vocabulary) + num_buckets, dimensions)

    def aggregate_partition(batches: Batches) -> Batches:
        vocabulary_index = pd.Index(vocabulary)
        sums = np.zeros(shape)
        for batch in batches:
            words = split_words(batch["text"], verbatim=True)
            row_offsets = (
                _lookup_vocabulary_indices(words.hashes, vocabulary_index, num_buckets)
                * dimensions
            )
            text_indices = words.text_of_words()
            entries = index_vector_entries(words.hashes, dimensions)
            for distance in range(1, window_size + 1):
                left = slice(None, -distance)
                right = slice(distance, None)
                same_text = text_indices[left] == text_indices[right]
                for dim_indices, signs in entries:
                    for word, neighbour in ((left, right), (right, left)):
                        np.add.at(
                            sums.ravel(),
                            row_offsets[word] + dim_indices[neighbour],
                            signs[neighbour] * same_text,
                        )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T.astype(np.int64)], ["row", *sum_cols]
        )

    sum_cols = [f"sum_{i}" for i in range(dimensions)]
    partial_sums_df = map_batches(
        texts_df,
        aggregate_partition,
        ", ".join(f"{name} long" for name in ["row", *sum_cols]),
    )
    row_indices, *columns = (
        partial_sums_df.groupBy("row").sum(*sum_cols).toArrow().columns
    )
    sums = np.zeros(shape)
    sums[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return sums


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def train_word_vectors(
    docs: DataFrame,
    text_col: str = "text",
    vocabulary_size: int = 1 << 14,
    dimensions: int = 64,
    window_size: int = 2,
    num_buckets: int = 1 << 15,
) -> WordVectors:
    """Train vectors for frequent words and hash buckets on all documents, using ``window_size`` neighbours per side."""
    texts_df = docs.select(sanitize_text(text_col).alias("text"))
    with scratch_scope(docs.sparkSession):
        counts_df = map_batches(
            _deduplicate_texts(texts_df), _count_words, "word long, count long"
        )
        counts_df = counts_df.groupBy("word").agg(F.sum("count").alias("n"))
        top_words = (
            counts_df.orderBy(F.desc("n"), "word").limit(vocabulary_size).toArrow()
        )
    vocabulary = top_words["word"].to_numpy().view(np.uint64)
    sums = compute_context_vectors(
        texts_df, vocabulary, dimensions, window_size, num_buckets
    )
    # The most frequent words dominate every context, so subtract the corpus-wide direction to distinguish words.
    return WordVectors(
        vocabulary,
        _l2_normalise(_l2_normalise(sums) - _l2_normalise(sums.sum(axis=0))).astype(
            np.float32
        ),
    )


def pool_embeddings(model: WordVectors, texts: pa.Array) -> np.ndarray:
    """Return each text's features: its mean word vector, two repetition measures and its log word count.

    Index vectors of different words are nearly orthogonal, so their mean has a large norm only when a few words
    dominate the text, and adjacent vectors match only when a word is repeated. A text with no words yields zeros.
    """
    words = split_words(texts, verbatim=True)
    dimensions = model.vectors.shape[1]
    text_indices = words.text_of_words()
    word_counts = np.maximum(np.diff(words.first), 1)
    vector_indices = _lookup_vocabulary_indices(
        words.hashes, pd.Index(model.words), len(model.vectors) - len(model.words)
    )

    sums = np.zeros((len(texts), dimensions))
    for i, (start, end) in enumerate(pairwise(words.first.tolist())):
        for batch_start in range(start, end, _WORDS_PER_BATCH):
            sums[i] += model.vectors.take(
                vector_indices[batch_start : min(batch_start + _WORDS_PER_BATCH, end)],
                axis=0,
            ).sum(axis=0)

    entries = index_vector_entries(words.hashes, dimensions)
    index_sums = sum(
        np.bincount(text_indices * dimensions + dim_indices, signs, sums.size)
        for dim_indices, signs in entries
    )
    concentration = (
        np.linalg.norm(index_sums.reshape(sums.shape), axis=1)
        / np.sqrt(_NONZERO_ENTRIES)
        / word_counts
    )
    repeat_text_indices = text_indices[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ]
    repeat_rate = np.bincount(repeat_text_indices, minlength=len(texts)) / word_counts
    return np.column_stack(
        [sums / word_counts[:, None], concentration, repeat_rate, np.log(word_counts)]
    )
