"""Training utilities shared by the three classifiers: bounded sampling of labelled data and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import seeded_uniform
from tallyweir.llm.rows import sanitize_text
from tallyweir.llm.simhash import compare_tiles, fingerprint
from tallyweir.operators.skew import (
    BlockOrdering,
    collect_at_most,
    top_n_per_group,
    with_running_sums,
)
from tallyweir.sources.scratch import materialize

# About one in a million pairs of unrelated texts falls within this Hamming distance.
_NEAR_DUPLICATE_RADIUS = 13
_HASH_RANGE_BITS = 8


class Sample(NamedTuple):
    """Sampled rows and the row count per label before sampling."""

    rows: DataFrame
    label_counts: dict


def balanced_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, seed: int
) -> Sample:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each value of the non-null ``label`` column.

    Sampling is based on a hash of ``key_cols``, so it is independent of partitioning. A pre-filter in the scan keeps
    about twice the quota, and only those rows are shuffled.
    """
    label_counts = dict(
        collect_at_most(
            df.groupBy("label").count(),
            max_rows,
            "labels for a sample of that many rows",
        )
    )
    if not label_counts:
        return Sample(df.limit(0), label_counts)
    quota = max_rows // len(label_counts)
    label_fractions = chain.from_iterable(
        (label, (2 * quota + 50) / count) for label, count in label_counts.items()
    )
    random_value = seeded_uniform(seed, *key_cols)
    candidates_df = df.filter(
        random_value <= F.create_map(*map(F.lit, label_fractions))[F.col("label")]
    ).distinct()
    return Sample(
        top_n_per_group(
            candidates_df, ["label"], [random_value, *key_cols], quota
        ).drop("rank"),
        label_counts,
    )


def _build_text_metadata(sample_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project each text to its label, its hash and ``extra_cols``.

    Only these narrow rows are grouped by label, because the label distribution may be heavily skewed.
    """
    return sample_df.select("label", F.xxhash64("text").alias("text_hash"), *extra_cols)


def _filter_by_metadata(sample_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Keep the texts present in ``metadata_df``, using a broadcast semi-join to avoid shuffling them.

    The sample's row limit also bounds the size of the broadcast.
    """
    join_keys = ["label", "text_hash"]
    hashed_df = sample_df.withColumn("text_hash", F.xxhash64("text"))
    return hashed_df.join(
        F.broadcast(metadata_df.select(*join_keys)), join_keys, "left_semi"
    ).drop("text_hash")


def _limit_cumulative_size(
    metadata_df: DataFrame, size: Column, limit: int
) -> DataFrame:
    """Keep each label's rows, in hash order, while the running sum of ``size`` is within ``limit``.

    Each label's running sum is computed across 256 hash ranges.
    """
    hash_ordering = BlockOrdering(
        ["text_hash"], [F.shiftright("text_hash", 64 - _HASH_RANGE_BITS)]
    )
    return with_running_sums(
        metadata_df, ["label"], hash_ordering, {"so_far": size}
    ).filter(F.col("so_far") <= limit)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    seed: int,
    key: str,
    text: str,
) -> Sample:
    """Sample at most ``max_rows`` distinct (``label``, ``text``) pairs, split evenly between labels 0 and 1 as a quota.

    Other label values, null ids and ids with conflicting labels are excluded. The ids are sampled first and then
    broadcast. Only the sampled texts are shuffled, once, to drop exact duplicates.
    """
    raw_labels_df = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("mark")
    )
    consistent_labels_df = (
        raw_labels_df.filter(F.col("mark").isin(0, 1))
        .groupBy("id")
        .agg(F.min("mark").cast("int").alias("label"), F.max("mark").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    texts_df = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    matched_labels_df = materialize(
        consistent_labels_df.join(texts_df.select("id").distinct(), "id").select(
            "id", "label"
        ),
        "labels",
    )
    sampled_ids_df, label_counts = balanced_sample(
        matched_labels_df, ["id"], max_rows, seed
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_ids_df), "id")
        .select("label", sanitize_text("text").alias("text"))
        .distinct()
    )
    sample_df = materialize(sample_df, "drawn-texts")
    quota = max_rows // max(len(label_counts), 1)
    return Sample(
        _filter_by_metadata(
            sample_df,
            _limit_cumulative_size(_build_text_metadata(sample_df), F.lit(1), quota),
        ),
        label_counts,
    )


def limit_sample_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep untruncated texts in hash order, up to half of ``max_bytes`` per label.

    Any text larger than one eighth of ``max_bytes`` is dropped.
    """
    sizes_df = _build_text_metadata(
        sample_df, F.octet_length("text").alias("bytes")
    ).filter(F.col("bytes") <= max_bytes // 8)
    return _filter_by_metadata(
        sample_df, _limit_cumulative_size(sizes_df, F.col("bytes"), max_bytes // 2)
    )


def drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one text per near-duplicate group within each label. The sample must be materialized and bounded in size.

    Edited copies of a text are not independent observations. Counting them separately would make all of the text's
    words appear predictive of its label.
    """

    def select_representatives(group: pa.Table) -> pa.Table:
        group = group.sort_by("text_hash")
        fingerprints, first_idx = np.unique(
            group["fingerprint"].to_numpy(), return_index=True
        )
        duplicates, _ = compare_tiles(
            fingerprints, fingerprints, _NEAR_DUPLICATE_RADIUS
        )
        return group.drop_columns("fingerprint").take(
            first_idx[~np.isin(fingerprints, duplicates)]
        )

    fingerprints_df = _build_text_metadata(
        sample_df, fingerprint("text").alias("fingerprint")
    )
    representatives_df = fingerprints_df.groupBy("label").applyInArrow(
        select_representatives, fingerprints_df.drop("fingerprint").schema
    )
    return _filter_by_metadata(sample_df, representatives_df)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
    apply_constraints: Callable[[], object] | None = None,
) -> None:
    """Optimise ``weights`` in place with Adam (Kingma and Ba 2015).

    The learning rate decays linearly over the second half of the steps.
    """
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        step_size = learning_rate * min(1.0, 2 * (steps + 1 - step) / steps)
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, compute_gradients(), strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.02 * (gradient * gradient - v)
            weight -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
            )
        if apply_constraints:
            apply_constraints()
