"""Approximate nearest neighbour search over dense vectors by cosine similarity, with every vector as a query.

Vectors are indexed in a k-means tree with a bounded fan-out and a target leaf size, so its depth grows with the
corpus. Each level is stored as a table. Queries traverse the tree by beam search, keeping the closest cells at each
level. The beam width is calibrated on a sample against exact search, so clustered embeddings need few comparisons.
Unclustered embeddings would have to probe a fraction of all leaves, replicating the query for each one, so they fall
back to brute-force search in a few large tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import seeded_uniform
from tallyweir.models.scaling import matrix_to_lists, lists_to_matrix
from tallyweir.models.splits import SEED
from tallyweir.operators.skew import (
    CogroupSide,
    skew_join,
    cogroup_in_tiles,
    sample_rows,
    top_n_per_group,
)
from tallyweir.sources.scratch import materialize, materialize_lookup

DIMENSIONS = 64
LEAF_ROWS = 256
FAN_OUT = 256
TILE_ROWS = 2_048
WIDE_TILE_ROWS = 200_000

_NORM_EPSILON = 1e-10
_TRAINING_ROWS_PER_CELL = 32
_KMEANS_ITERATIONS = 8
_UPPER_BEAM_FACTOR = 4
_CALIBRATION_QUERIES = 256
_NARROW_BEAM = 16
_COMPARISONS_PER_VISIT = 32_768
_MIN_SLICES = 5
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 2_048
_PAIR_SCHEMA = "query_id bigint, match_id bigint, score double, cell bigint"


def filter_valid_vectors(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return full-length, finite embeddings as ``point``. They are shuffled as is and normalised inside the tasks."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_embeddings = embeddings.filter(
        (F.size("embedding") == dimensions) & is_finite
    )
    return valid_embeddings.select("vec_id", F.col("embedding").alias("point"))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / (np.linalg.norm(matrix, axis=1, keepdims=True) + _NORM_EPSILON)


def _compute_top_k_pairs(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    count: int,
    others_only: bool,
) -> pa.Table:
    """Return each query's top ``count`` candidates, breaking ties by lower ID. Both inputs must be non-empty."""
    candidates = candidates.sort_by("vec_id")
    query_ids = np.asarray(queries["vec_id"])
    match_ids = np.asarray(candidates["vec_id"])
    scores = (
        _l2_normalize(lists_to_matrix(queries["point"]))
        @ _l2_normalize(lists_to_matrix(candidates["point"])).T
    ).round(12)
    if others_only:
        scores[query_ids[:, None] == match_ids] = -np.inf
    query_idx, results = np.arange(len(query_ids)), []
    for _ in range(min(count, len(match_ids))):
        best_idx = scores.argmax(axis=1)
        pairs = {
            "query_id": query_ids,
            "match_id": match_ids[best_idx],
            "score": scores[query_idx, best_idx],
        }
        results.append(
            pa.table({**pairs, "cell": candidates["cell"].take(best_idx)}).filter(
                np.isfinite(pairs["score"])
            )
        )
        scores[query_idx, best_idx] = -np.inf
    return pa.concat_tables(results)


def _compute_incremental_top_k(
    query_matrix: np.ndarray,
    query_ids: np.ndarray,
    candidate_matrix: np.ndarray,
    match_ids: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ID, candidate index and score of each query's top ``count`` matches, excluding self-matches.

    Candidates are scored in batches of increasing size, and only those that beat a query's current k-th score are
    ranked. Ties are broken by lower candidate index.
    """
    query_idx = np.zeros(0, int)
    candidate_idx = np.zeros(0, int)
    scores = np.zeros(0)
    thresholds = np.full(len(query_matrix), -np.inf)
    start = 0
    while start < len(candidate_matrix):
        stop = start + min(max(start, count), _CANDIDATE_BATCH_SIZE)
        similarities = query_matrix @ candidate_matrix[start:stop].T
        row, column = np.divmod(
            np.flatnonzero(similarities > thresholds[:, None]), similarities.shape[1]
        )
        not_self_match = query_ids[row] != match_ids[start + column]
        row = row[not_self_match]
        column = column[not_self_match]
        query_idx = np.append(query_idx, row)
        candidate_idx = np.append(candidate_idx, start + column)
        scores = np.append(scores, similarities[row, column].round(12))
        order = np.lexsort((-scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == count - 1]
        top_k_idx = order[ranks < count]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        query_idx = query_idx[top_k_idx]
        candidate_idx = candidate_idx[top_k_idx]
        scores = scores[top_k_idx]
        start = stop
    return query_ids[query_idx], candidate_idx, scores


def _rank_top_k(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["query_id"], [F.desc("score"), "match_id"], count, "hit_rank"
    )


def _search_cells(
    probes: DataFrame, members: DataFrame, count: int, others_only: bool = False
) -> DataFrame:
    """Return each query's ``count`` nearest members (centroids or vectors) across all the cells it probes."""

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        return _compute_top_k_pairs(queries, candidates, count, others_only)

    tiles = cogroup_in_tiles(
        CogroupSide(probes, "vec_id", TILE_ROWS),
        CogroupSide(members, "vec_id", TILE_ROWS),
        key="cell",
    )
    return _rank_top_k(tiles.applyInArrow(search_tile, _PAIR_SCHEMA), count)


def _assign_root_cell(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cell", F.lit(0).cast("long"))


def _brute_force_search(vectors: DataFrame, corpus: DataFrame, count: int) -> DataFrame:
    """Return each vector's ``count`` nearest other corpus vectors. Rows shuffle once per slice of the other side."""

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        candidates = candidates.sort_by("vec_id")
        results = []
        candidate_matrix = _l2_normalize(lists_to_matrix(candidates["point"]))
        match_ids = np.asarray(candidates["vec_id"])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_matrix = _l2_normalize(lists_to_matrix(batch["point"]))
            query_ids, candidate_idx, scores = _compute_incremental_top_k(
                query_matrix,
                np.asarray(batch["vec_id"]),
                candidate_matrix,
                match_ids,
                count,
            )
            results.append(
                pa.table(
                    {
                        "query_id": query_ids,
                        "match_id": match_ids[candidate_idx],
                        "score": scores,
                    }
                )
            )
        return pa.concat_tables(results)

    sides = [
        CogroupSide(
            _assign_root_cell(df),
            "vec_id",
            min(WIDE_TILE_ROWS, math.ceil(df.count() / _MIN_SLICES)),
        )
        for df in (vectors, corpus)
    ]
    pairs = cogroup_in_tiles(*sides, key="cell").applyInArrow(
        search_tile, "query_id bigint, match_id bigint, score double"
    )
    return _rank_top_k(pairs, count)


def _descend_level(
    vectors: DataFrame, probes: DataFrame, centroids: DataFrame, beam_width: int
) -> DataFrame:
    """Return one row per vector for each of the ``beam_width`` nearest children of the cells it probes."""
    nearest_cells = (
        _search_cells(probes, centroids, beam_width)
        .select("query_id", "match_id")
        .toDF("vec_id", "cell")
    )
    return vectors.join(materialize(nearest_cells, "visits"), "vec_id")


def _fit_child_centroids(
    assignments: DataFrame, rows_per_child: float, seed: int
) -> DataFrame:
    """Split each cell with spherical k-means on a bounded sample. A centroid's ``vec_id`` is the child cell's ID."""

    def fit_kmeans(sample: pa.Table) -> pa.Table:
        points = _l2_normalize(lists_to_matrix(sample.sort_by("draw")["point"]))
        centroids = points[: sample["children"][0].as_py()]
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
            centroids = _l2_normalize(sums)
        parent_ids = np.full(len(centroids), sample["cell"][0].as_py())
        child_ids = parent_ids * fan_out + np.arange(len(parent_ids))
        return pa.table(
            {
                "cell": parent_ids,
                "vec_id": child_ids,
                "point": matrix_to_lists(centroids.astype(np.float32)),
            }
        )

    fan_out = FAN_OUT
    random_value = seeded_uniform(seed, "vec_id")
    cell_sizes = assignments.groupBy("cell").count()
    cell_sizes = cell_sizes.withColumn(
        "children", F.least(F.lit(fan_out), F.ceil(F.col("count") / rows_per_child))
    )
    with_sizes = skew_join(
        assignments, materialize_lookup(cell_sizes, "cell-sizes"), ["cell"]
    ).withColumn("draw", random_value)
    sample = with_sizes.filter(
        random_value * F.col("count") <= F.col("children") * _TRAINING_ROWS_PER_CELL
    )
    return sample.groupBy("cell").applyInArrow(
        fit_kmeans, "cell bigint, vec_id bigint, point array<float>"
    )


def _prune_empty_cells(
    levels: Sequence[DataFrame], members: DataFrame
) -> list[DataFrame]:
    """Drop the cells whose subtree contains no vectors from every level."""
    pruned_levels = []
    for centroids in reversed(levels):
        members = materialize(
            centroids.join(members.select("cell").distinct().toDF("vec_id"), "vec_id"),
            "level",
        )
        pruned_levels.insert(0, members)
    return pruned_levels


@dataclass(frozen=True)
class KMeansTreeIndex:
    """A hierarchical k-means index.

    ``levels`` holds the centroids of each level's non-empty cells, top level first. ``filed`` holds the indexed
    vectors with their leaf ``cell``.
    """

    levels: Sequence[DataFrame]
    filed: DataFrame

    @classmethod
    def build(cls, corpus: DataFrame, seed: int = SEED) -> KMeansTreeIndex:
        """Index a materialised corpus using the fewest levels that give about ``LEAF_ROWS`` vectors per leaf."""
        num_leaves = max(corpus.count() / LEAF_ROWS, 1)
        depth = max(math.ceil(math.log(num_leaves, FAN_OUT / 2)), 1)
        assignments = _assign_root_cell(corpus)
        levels = []
        for levels_below in reversed(range(depth)):
            rows_per_child = LEAF_ROWS * num_leaves ** (levels_below / depth)
            levels.append(
                materialize(
                    _fit_child_centroids(assignments, rows_per_child, seed), "centroids"
                )
            )
            # Upper-level cells can split a cluster. Assigning leaves by beam search regroups it in a single leaf.
            reassigned = (
                _descend_level(corpus, assignments, levels[-1], 1)
                if levels_below
                else cls(levels, assignments).visits(corpus, 1)
            )
            assignments = materialize(reassigned, "cells")
            levels = _prune_empty_cells(levels, assignments)
        return cls(levels, assignments)

    def visits(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Return one row per query for each of the ``beam_width`` leaves to probe. Upper levels use a wider beam."""
        probes = _assign_root_cell(queries)
        for centroids in self.levels[:-1]:
            probes = _descend_level(
                queries, probes, centroids, _UPPER_BEAM_FACTOR * beam_width
            )
        return _descend_level(queries, probes, self.levels[-1], beam_width)

    def beam_for(
        self, count: int, recall: float, seed: int = SEED, widest: float = math.inf
    ) -> int | None:
        """Find a beam width that reaches the target ``recall`` on the ``count`` true neighbours of sampled queries.

        Return ``None`` if the width would have to exceed ``widest``.
        """
        sample = materialize(
            sample_rows(
                self.filed.drop("cell"), "vec_id", _CALIBRATION_QUERIES, seed + 1
            ),
            "sample",
        )
        queries = sample.toArrow()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _compute_top_k_pairs(
                    queries, batch, count, others_only=True
                ).to_batches()

        ground_truth = _rank_top_k(
            self.filed.mapInArrow(search_batches, _PAIR_SCHEMA), count
        ).select("query_id", "cell")
        ground_truth = materialize(
            ground_truth.toDF("vec_id", "cell"), "true-neighbours"
        )
        beam_width = 1
        allowed_misses = (1 - recall) * ground_truth.count()
        while (
            ground_truth.join(
                self.visits(sample, beam_width), ground_truth.columns, "left_anti"
            ).count()
            > allowed_misses
        ):
            beam_width *= 2
            if beam_width > widest:
                return None
        return beam_width


def find_nearest_neighbours(
    vectors: DataFrame, count: int = 8, recall: float = 0.96, seed: int = SEED
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per vector, with their exact cosine similarity.

    ``vectors`` is the output of ``filter_valid_vectors``. Self-matches are excluded.
    """
    # Ties are broken by lower ID, so only the first count + 1 duplicates of a vector can ever be a match.
    corpus = materialize(
        top_n_per_group(vectors, ["point"], ["vec_id"], count + 1).drop("rank"),
        "corpus",
    )
    index = KMeansTreeIndex.build(corpus, seed)
    beam_width = index.beam_for(
        count,
        recall,
        seed,
        widest=max(_NARROW_BEAM, corpus.count() / _COMPARISONS_PER_VISIT),
    )
    if beam_width is None:
        return _brute_force_search(vectors, index.filed, count).select(
            "query_id", "hit_rank", "match_id", "score"
        )
    hits = materialize(
        _search_cells(
            index.visits(vectors, beam_width), index.filed, count, others_only=True
        ),
        "hits",
    )
    complete_query_ids = hits.filter(F.col("hit_rank") == count).select("query_id")
    incomplete_queries = materialize(
        vectors.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"),
        "short-of-hits",
    )
    if beam_width <= count and not incomplete_queries.isEmpty():
        # These queries probed only very small leaves. No leaf is empty, so count + 1 leaves are always enough.
        retry_hits = _search_cells(
            index.visits(incomplete_queries, count + 1),
            index.filed,
            count,
            others_only=True,
        )
        hits = hits.join(complete_query_ids, "query_id", "left_semi").unionByName(
            retry_hits
        )
    return hits.select("query_id", "hit_rank", "match_id", "score")
