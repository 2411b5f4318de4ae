"""Detect benchmark items in training documents, including reworded or edited copies.

1. Items are split into overlapping chunks of bounded length (keyed by ``part``), and the chunks are deduplicated.
2. A chunk's *seeds* are its rare word n-grams. Rarity is estimated from the corpus frequency of the n-gram's words
   rather than of the n-gram itself, so a heavily leaked item keeps its seeds. It also keeps seeds that it shares with
   other items, such as multiple questions about the same passage.
3. Documents are split into overlapping passages. A bounded-size Bloom filter drops passages without seeds during the
   scan, and an equi-join on the seeds pairs the rest with chunks. The benchmark need not fit in memory. Seeds shared by
   the same set of chunks are joined and counted once as a *seed group* (keyed by ``stretch``), and only the count is
   fanned out to those chunks.
4. Each pair is scored by word-level Smith-Waterman alignment: 1 for a match, and -1/2 for a substitution, insertion or
   deletion.

Case and punctuation are ignored. Null or empty texts never match, nor do items shorter than ``min_words`` words. Items
with identical text are reported under their smallest ID.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    Batches,
    flatten,
    map_batches,
    to_list_array,
    counts_to_offsets,
    counts_to_indices,
)
from tallyweir.llm.rows import row_locator, pack_columns, unpack_columns, sanitize_text
from tallyweir.llm.words import mix64, split_words
from tallyweir.operators.skew import skew_join
from tallyweir.sources.scratch import materialize_with_cleanup, materialize

CHUNK_WORDS = 64
PASSAGE_WORDS = 4 * CHUNK_WORDS

_MIN_SEEDS_PER_CHUNK = 4
_PAIRS_PER_BATCH = 256
_BLOOM_CELLS_PER_VALUE = 16
_MAX_BLOOM_CELLS = 1 << 22
_MATCH, _PENALTY = 2, 1
_ALIGNMENT_SCHEMA = "aligned_words double, part_words long, start long, end long"


class MatchConfig(NamedTuple):
    """Thresholds for seed selection and leak detection."""

    gram_words: int = 3
    max_seed_chance: float = 1e-7
    """Maximum product of word frequencies for a rare n-gram. The rarer half of a chunk's n-grams always qualify."""
    template_parts: int = 16
    """N-grams shared by more chunks than this can still be seeds, but never displace a chunk's more specific ones."""
    min_seeds: int = 2
    """Minimum number of seeds that a passage and a chunk must share to be aligned."""
    min_share: float = 0.4
    min_words: int = 8
    enough_words: int = 13
    """A leak must score at least ``min_share`` of the chunk's word count, clamped between ``min_words`` and this."""


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each hash sets two bits of one 64-bit cell. False positives are possible."""

    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        cells = self.cells.take(
            (hashes >> np.uint64(12)).view(np.int64) & (len(self.cells) - 1)
        )
        indices = np.flatnonzero(cells)
        cells, hashes = cells[indices], hashes[indices]
        return indices[
            (cells >> (hashes & 63)) & (cells >> (hashes >> 6 & 63)) & 1 == 1
        ]


def _build_bloom_filter(hashes_df: DataFrame) -> BloomFilter:
    hashes_df = hashes_df.toDF("hash")
    num_cells = min(
        _MAX_BLOOM_CELLS, 1 << (_BLOOM_CELLS_PER_VALUE * hashes_df.count()).bit_length()
    )
    bitmask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
    )
    nonzero_cells = (
        hashes_df.groupBy(F.shiftright("hash", 12).bitwiseAND(num_cells - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every sliding window of ``n`` consecutive words."""
    ngrams = word_hashes
    for offset in range(1, n):
        ngrams = mix64(ngrams[:-1]) ^ word_hashes[offset:]
    return ngrams


def _split_items(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in batches:
        words = split_words(batch["text"])
        item_indices, chunks = [], []
        for item_index, (item_start, item_end) in enumerate(
            pairwise(words.first.tolist())
        ):
            if item_end - item_start >= matching.min_words:
                last_start = max(item_start, item_end - CHUNK_WORDS)
                for start in [
                    *range(item_start, last_start, CHUNK_WORDS // 2),
                    last_start,
                ]:
                    item_indices.append(item_index)
                    chunks.append(
                        words.hashes[start : min(start + CHUNK_WORDS, item_end)]
                    )
        ngrams = [ngram_hashes(chunk, matching.gram_words) for chunk in chunks]
        list_arrays = [
            pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
            for rows in (chunks, ngrams)
        ]
        item_ids = batch["item_id"].take(np.array(item_indices, np.int64))
        yield pa.record_batch([item_ids, *list_arrays], ["item_id", "words", "grams"])


def _build_benchmark_chunks(
    benchmark_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the distinct chunks with their key (``part``), ``words`` and ``grams`` hashes, and smallest ``item_id``."""
    items_df = benchmark_df.select("item_id", sanitize_text("text").alias("text"))
    chunks_df = map_batches(
        items_df,
        partial(_split_items, matching),
        "words array<long>, grams array<long>",
        "item_id",
    )
    deduplicated_df = chunks_df.groupBy("words", "grams").agg(
        F.min("item_id").alias("item_id")
    )
    return materialize(
        deduplicated_df.withColumn("part", F.xxhash64("words")), "item-parts"
    )


def _word_frequencies(texts_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Return the relative corpus frequency (``share``) of each benchmark ``word``."""
    vocab_filter = _build_bloom_filter(chunks_df.select(F.explode("words")))

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            hashes = split_words(batch["text"]).hashes
            words, counts = np.unique(
                hashes[vocab_filter.may_hold(hashes)], return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(hashes) - counts.sum()]}
            )

    word_counts = map_batches(
        texts_df.select("text"), count_words, "word long, count long"
    ).groupBy("word")
    word_counts = materialize(
        word_counts.agg(F.sum("count").alias("count")), "word-counts"
    )
    total_words = word_counts.agg(F.sum("count")).first()[0] or 1
    return word_counts.select("word", (F.col("count") / total_words).alias("share"))


def select_seeds(
    chunks_df: DataFrame, frequencies_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return (``seed``, ``part``) pairs. N-grams with a word absent from the corpus cannot match and are dropped."""
    words_df = chunks_df.select(
        "part", F.posexplode(F.arrays_zip("words", "grams")).alias("place", "at")
    )
    words_df = words_df.select(
        "part",
        "place",
        F.col("at.words").alias("word"),
        F.col("at.grams").alias("seed"),
    )
    ngram_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(0, matching.gram_words - 1)
    )
    ngrams_df = skew_join(words_df, frequencies_df, ["word"]).withColumn(
        "chance", F.product(F.zeroifnull("share")).over(ngram_window)
    )
    candidates_df = ngrams_df.filter("seed is not null and chance > 0").select(
        "seed", "part", "chance"
    )
    ngrams_df = materialize(candidates_df.distinct(), "grams")

    template_flags_df = ngrams_df.groupBy("seed").agg(
        (F.count("*") > matching.template_parts).alias("template")
    )
    chunk_window = Window.partitionBy("part")
    rarity_rank = F.row_number().over(chunk_window.orderBy("chance", "seed"))
    templates_last_rank = F.row_number().over(
        chunk_window.orderBy("template", "chance", "seed")
    )
    ranked_df = skew_join(ngrams_df, template_flags_df, ["seed"]).withColumns(
        {
            "rank": F.least(rarity_rank, templates_last_rank),
            "of": F.count("*").over(chunk_window),
        }
    )
    is_rare = (F.col("chance") <= matching.max_seed_chance) | (
        2 * F.col("rank") <= F.col("of") + 1
    )
    return ranked_df.filter(is_rare | (F.col("rank") <= _MIN_SEEDS_PER_CHUNK)).select(
        "seed", "part"
    )


def _find_candidate_pairs(
    passages_df: DataFrame, seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the pairs of passage (``number``) and chunk (``part``) that share at least ``min_seeds`` seeds.

    Each seed belongs to one seed group, keyed by a hash of its set of chunks, so the join on seeds never fans out.
    """
    seed_groups_df = materialize(
        seeds.groupBy("seed").agg(F.bit_xor("part").alias("stretch")), "stretches"
    )
    group_chunks_df = (
        skew_join(seeds, seed_groups_df, ["seed"]).select("stretch", "part").distinct()
    )
    hits_df = skew_join(
        passages_df.select("number", F.explode("seeds").alias("seed")),
        seed_groups_df,
        ["seed"],
        "inner",
    )
    hit_counts_df = skew_join(
        hits_df.groupBy("number", "stretch").count(),
        group_chunks_df,
        ["stretch"],
        "inner",
    )
    pairs_df = hit_counts_df.groupBy("number", "part").agg(
        F.sum("count").alias("count")
    )
    return pairs_df.filter(F.col("count") >= matching.min_seeds).select(
        "number", "part"
    )


def _split_passages(
    seeds: BloomFilter, matching: MatchConfig, batches: Batches
) -> Batches:
    """Split documents into passages and yield those with at least ``min_seeds`` Bloom filter hits.

    Passages overlap by half, so any alignment is fully contained in one of them.
    """
    stride = PASSAGE_WORDS // 2
    for batch in batches:
        words = split_words(batch["text"])
        ngrams = ngram_hashes(words.hashes, matching.gram_words)
        hits = seeds.may_hold(ngrams)

        doc_indices, passage_positions = counts_to_indices(
            np.maximum((np.diff(words.first) - 1) // stride, 1)
        )
        word_starts = words.first[doc_indices] + passage_positions * stride
        word_ends = np.minimum(
            word_starts + PASSAGE_WORDS, words.first[doc_indices + 1]
        )
        first_hits = np.searchsorted(hits, word_starts)
        hit_counts = (
            np.searchsorted(hits, word_ends - matching.gram_words + 1) - first_hits
        )

        selected = np.flatnonzero(hit_counts >= matching.min_seeds)
        passage_indices, hit_positions = counts_to_indices(hit_counts[selected])
        candidate_seeds = ngrams[
            hits[first_hits[selected][passage_indices] + hit_positions]
        ]
        char_starts, char_ends = (
            words.starts[word_starts[selected]],
            words.ends[word_ends[selected] - 1],
        )
        texts = [
            words.points[start:end].tobytes().decode("utf-32-le")
            for start, end in zip(char_starts, char_ends)
        ]
        yield pa.record_batch(
            {
                "locator": batch["locator"].take(doc_indices[selected]),
                "offset": char_starts - words.text_starts[doc_indices[selected]],
                "passage": pa.array(texts, pa.string()),
                "seeds": to_list_array(
                    candidate_seeds.view(np.int64),
                    counts_to_offsets(hit_counts[selected]),
                ),
            }
        )


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, pad_value: int
) -> np.ndarray:
    lengths = np.diff(offsets)
    padded = np.full((len(lengths), lengths.max()), pad_value, np.uint64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded


def smith_waterman(
    chunks: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment's score in words, and its start and end in the passage, for each pair of rows.

    Each DP cell is encoded as ``score * scale + start_column``, so taking a maximum also propagates the alignment's
    start. With a linear gap penalty, the gaps within a row can be computed as a cumulative maximum.
    """
    scale = passages.shape[1] + 1
    zero_score_row = np.arange(scale, dtype=np.int32)
    gap_costs = zero_score_row * (_PENALTY * scale)
    cells = best = np.tile(zero_score_row, (len(passages), 1))
    for word in chunks.T:
        match_scores = np.where(
            passages == word[:, None],
            np.int32(_MATCH * scale),
            np.int32(-_PENALTY * scale),
        )
        row = np.maximum(zero_score_row, cells - _PENALTY * scale)
        np.maximum(row[:, 1:], cells[:, :-1] + match_scores, out=row[:, 1:])
        cells = np.maximum.accumulate(row + gap_costs, axis=1) - gap_costs
        best = np.maximum(best, cells)
    ends = (best // scale).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), ends], scale)
    return scores / _MATCH, starts, ends


def _align_batches(batches: Batches) -> Batches:
    sub_batches = (
        batch.slice(i, _PAIRS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _PAIRS_PER_BATCH)
    )
    for batch in sub_batches:
        words, (chunk_words, chunk_offsets) = split_words(batch["passage"]), flatten(
            batch["words"]
        )
        chunks = _pad_sequences(
            chunk_words.to_numpy().view(np.uint64), chunk_offsets, 0
        )
        scores, starts, ends = smith_waterman(
            chunks, _pad_sequences(words.hashes, words.first, 1)
        )
        char_shift = batch["offset"].to_numpy() - words.text_starts[:-1]
        yield pa.record_batch(
            {
                "locator": batch["locator"],
                "item_id": batch["item_id"],
                "aligned_words": scores,
                "part_words": np.diff(chunk_offsets),
                "start": words.starts[words.first[:-1] + starts] + char_shift,
                "end": words.ends[words.first[:-1] + ends - 1] + char_shift,
            }
        )


def _find_leak_alignments(
    docs: DataFrame, benchmark_df: DataFrame, matching: MatchConfig, key: str, text: str
) -> DataFrame:
    texts_df = docs.select(
        row_locator(key, text).alias("locator"), sanitize_text(text).alias("text")
    )
    chunks_df = _build_benchmark_chunks(benchmark_df, matching)
    seeds = materialize(
        select_seeds(chunks_df, _word_frequencies(texts_df, chunks_df), matching),
        "seeds",
    )

    split_kernel = partial(
        _split_passages, _build_bloom_filter(seeds.select("seed")), matching
    )
    passages_df = map_batches(
        texts_df,
        split_kernel,
        "offset long, passage string, seeds array<long>",
        "locator",
    )
    passages_df = materialize(
        passages_df.withColumn("number", F.monotonically_increasing_id()), "passages"
    )
    pairs_df = skew_join(
        _find_candidate_pairs(passages_df, seeds, matching), chunks_df, ["part"]
    ).join(passages_df, "number")
    pairs_df = pairs_df.select("locator", "item_id", "words", "offset", "passage")

    alignments_df = map_batches(
        pairs_df, _align_batches, _ALIGNMENT_SCHEMA, "locator", "item_id"
    )
    min_score = F.greatest(
        F.lit(matching.min_words), matching.min_share * F.col("part_words")
    )
    similarity = (F.col("aligned_words") / F.col("part_words")).alias("similarity")
    best_alignment = F.max_by(
        F.struct("aligned_words", similarity, "start", "end"),
        _alignment_sort_key(similarity),
    )
    leaks_df = alignments_df.filter(
        F.col("aligned_words") >= F.least(min_score, F.lit(matching.enough_words))
    )
    best_per_item_df = leaks_df.groupBy("locator", "item_id").agg(
        best_alignment.alias("best")
    )
    return best_per_item_df.select("locator.doc_id", "item_id", "best.*", "locator")


def _alignment_sort_key(similarity: Column) -> Column:
    """Return a sort key that ranks alignments by highest score, then highest similarity, then earliest position."""
    return F.struct("aligned_words", similarity, -F.col("start"), -F.col("end"))


def find_leaks(
    docs: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark_df`` (``item_id``, ``text``).

    Duplicate document rows are reported once. The output columns are ``doc_id``, ``item_id``, the best alignment's
    ``aligned_words``, its ``similarity`` from 0 to 1, its code point offsets in the document from ``start`` to ``end``
    (exclusive), and the document's ``locator``.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        "leaks",
        lambda: _find_leak_alignments(docs, benchmark_df, matching, key, text),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``leaked_items`` count and top-scoring leak (or nulls)."""
    leak = F.struct("item_id", "aligned_words", "similarity", "start", "end")
    top_leak = F.max_by(
        leak, F.struct(_alignment_sort_key(F.col("similarity")), F.xxhash64("item_id"))
    )
    leaks_by_doc = find_leaks(docs, benchmark_df, matching, key, text).groupBy(
        "locator"
    )
    leak_summary_df = leaks_by_doc.agg(
        F.count("*").alias("items"), top_leak.alias("leak")
    )
    return (
        docs.select(row_locator(key, text).alias("locator"))
        .join(leak_summary_df, "locator", "left")
        .select(
            "locator.doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("leaked_items"),
            "leak.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    matching: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all input columns."""
    leaks_df = find_leaks(docs, benchmark_df, matching, key, text)
    return unpack_columns(
        pack_columns(docs, locator=row_locator(key, text)).join(
            leaks_df.select("locator"), "locator", "left_anti"
        )
    )
