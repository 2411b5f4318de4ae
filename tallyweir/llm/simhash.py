"""Near-duplicate detection with SimHash (Charikar 2002), using an exact, tiled comparison of fingerprints.

A tile holds a bounded number of distinct fingerprints with the same popcount. Tiles are compared with XOR and a bit
count. A pair of tiles is pruned if their popcounts differ by more than the Hamming radius, since no two of their
fingerprints can then be within it. That filter alone would leave half of all pairs. However, fingerprints within
radius r also match on k of any r + k disjoint bit fields (Manku et al. 2007), so tiles are bucketed by each
combination of k fields and their values. As the corpus grows, first the fields widen and then k increases, which
keeps the mean bucket size below a fixed limit. Neither pruning step causes false negatives.

Exact duplicates share a fingerprint and are compared once. Each tile pair emits at most one edge per fingerprint.
Texts with no words have fingerprint zero, which is matched like any other value.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyweir.functions.columns import ColumnLike
from tallyweir.llm.batches import Batches, map_batches, map_column
from tallyweir.llm.components import connected_components, local_connected_components
from tallyweir.llm.rows import select_by_locators, row_locator
from tallyweir.operators.skew import skew_join
from tallyweir.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42
TILE_SIZE = 1 << 13
BUCKET_SIZE = 1 << 14

_SHINGLES_PER_BATCH = (1 << 16) - 1
_COMPARISONS_PER_BATCH = 1 << 16
_MATCHES_PER_FLUSH = 1 << 18
_MIN_BUCKET_BITS = 4
_MAX_BUCKETS_PER_FINGERPRINT = 128
_CELL_KEY = ["bucket", "ones"]
_TILE_KEY = [*_CELL_KEY, "slice"]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_simhash(text, shingle_words) for text in texts.to_pylist()
            ),
            "<i8",
        )
    )


def fingerprint(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a long: the bits set in more than half of the XXH64 hashes of its word shingles.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    return map_column(
        text_bytes, lambda: partial(_compute_simhash_batch, shingle_words), "long"
    )


def compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that form the same connected components as all fingerprint pairs within ``radius``.

    Buffered matches are periodically merged into the components, so memory stays bounded even if every pair matches.
    """
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    nodes = left[:0]
    roots = right[:0]
    matches = []
    num_buffered = 0
    for start in range(0, len(left), batch_size):
        diff_bits = (left[start : start + batch_size, None] ^ right).view(np.uint64)
        matches.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
        num_buffered += len(matches[-1])
        if num_buffered >= _MATCHES_PER_FLUSH or start + batch_size >= len(left):
            left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))
            nodes, roots = local_connected_components(
                np.append(nodes, left[left_idx]), np.append(roots, right[right_idx])
            )
            matches, num_buffered = [], 0
    return nodes, roots


def bucket_masks(
    num_fingerprints: int, radius: int, bucket_size: float = BUCKET_SIZE
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Each mask has enough bits to split ``num_fingerprints`` into buckets of ``bucket_size``. At radius 3, this takes
    4 masks for 10^9 fingerprints, 10 for 10^11 and 20 for 10^13. If a large radius would require hundreds of masks,
    larger buckets are used instead.
    """
    target_bits = max(
        _MIN_BUCKET_BITS, math.ceil(math.log2(max(num_fingerprints, 1) / bucket_size))
    )
    feasible_field_counts = [
        1,
        *(
            k
            for k in range(2, 64)
            if math.comb(radius + k, k) <= _MAX_BUCKETS_PER_FINGERPRINT
        ),
    ]
    fields_per_mask = max(
        feasible_field_counts, key=lambda k: min(target_bits, k * (64 // (radius + k)))
    )
    field_width = min(
        64 // (radius + fields_per_mask), math.ceil(target_bits / fields_per_mask)
    )
    field_masks = [
        ((1 << field_width) - 1) << (i * field_width)
        for i in range(radius + fields_per_mask)
    ]
    return [
        sum(combination) for combination in combinations(field_masks, fields_per_mask)
    ]


def _bucket_keys(masks: list[int]) -> Column:
    """Return the fingerprint's bucket key for each mask. Hash collisions only cause extra comparisons."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    masked_values = [
        F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        for mask in signed_masks
    ]
    return F.array(
        *[
            F.xxhash64(F.lit(mask_idx), value)
            for mask_idx, value in enumerate(masked_values)
        ]
    )


def candidate_tile_pairs(cells_df: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs that may contain a match, given the number of ``slices`` per bucket and popcount."""
    other_cells_df = cells_df.select(
        "bucket",
        F.col("ones").alias("other_ones"),
        F.col("slices").alias("other_slices"),
    )
    return (
        cells_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        .withColumn("other_ones", F.explode(F.sequence("ones", F.col("ones") + radius)))
        .join(other_cells_df, ["bucket", "other_ones"])
        .withColumn(
            "other_slice", F.explode(F.sequence(F.lit(0), F.col("other_slices") - 1))
        )
        .filter("other_ones > ones or other_slice >= slice")
        .select(*_TILE_KEY, "other_ones", "other_slice")
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    bucket_size: float = BUCKET_SIZE,
) -> DataFrame:
    """Return edges that connect, directly or transitively, all fingerprints within Hamming distance ``radius``.

    The ``fingerprint`` column of ``distinct_df`` must already be deduplicated.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    bucket = F.explode(
        _bucket_keys(bucket_masks(distinct_df.count(), radius, bucket_size))
    )
    bucketed_df = distinct_df.select(
        "fingerprint", bucket.alias("bucket"), F.bit_count("fingerprint").alias("ones")
    )
    cells_df = materialize(
        bucketed_df.groupBy(*_CELL_KEY).agg(
            F.ceil(F.count("*") / tile_size).alias("slices")
        ),
        "cells",
    )
    sliced_df = skew_join(bucketed_df, cells_df, _CELL_KEY).withColumn(
        "slice", F.pmod(F.xxhash64("fingerprint"), "slices")
    )
    tiles_df = materialize(
        sliced_df.groupBy(*_TILE_KEY).agg(F.collect_list("fingerprint").alias("tile")),
        "tiles",
    )
    other_tiles_df = tiles_df.toDF("bucket", "other_ones", "other_slice", "other_tile")
    pairs_df = (
        candidate_tile_pairs(cells_df, radius)
        .join(tiles_df, _TILE_KEY)
        .join(other_tiles_df, other_tiles_df.columns[:-1])
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            edges = [
                compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(local_connected_components(*map(np.concatenate, zip(*edges)))),
                ["left", "right"],
            )

    return map_batches(
        pairs_df.select("tile", "other_tile"), find_edges, "left long, right long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the component) and ``leader`` (the
    locator of the row with that id).
    """
    fingerprints_df = docs.select(
        row_locator(key, text).alias("locator"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("locator").alias("first")),
        "distinct-fingerprints",
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders_df = skew_join(
        components_df,
        components_df.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    groups_df = skew_join(
        fingerprints_df, leaders_df.select("fingerprint", "leader"), ["fingerprint"]
    )
    return groups_df.select(
        "locator.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "leader",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups_df = near_duplicate_groups(docs, shingle_words, radius, key, text)
    return select_by_locators(
        docs, groups_df.select(F.col("leader").alias("locator")).distinct(), key, text
    )
