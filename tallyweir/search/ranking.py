"""Exact top-k cosine search over sparse vectors, within each account.

Each account's queries are deduplicated, and its documents are partitioned into shards of bounded
size. A task projects documents onto the terms its queries use, keeps at most k duplicates of each
projection, and scores them with blockwise matrix multiplication. A query skips any block whose
maximum term weights cannot beat its k-th hit. Tasks emit only a shard's top k hits per query, never
all query-document pairs, and a large account is distributed over as many tasks as it has shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.skew import (
    CogroupSide,
    skew_join,
    cogroup_in_tiles,
    top_n_per_group,
)
from tallyweir.sources.scratch import materialize

SCORE_DECIMALS = 6
DOCUMENTS_PER_TILE = 50_000
QUERIES_PER_TILE = 10_000

_DOCUMENTS_PER_BLOCK = 256


def _extract_sparse_entries(
    rows: pa.Table, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and weight of each sparse entry whose term is in the sorted ``terms``."""
    term_ids, weights = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("dimensions", "weights")
    )
    row_idx = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["dimensions"]))
    in_terms = np.isin(term_ids, terms)
    return (
        row_idx[in_terms],
        np.searchsorted(terms, term_ids[in_terms]),
        weights[in_terms],
    )


def _to_dense_matrix(rows: pa.Table, terms: np.ndarray) -> np.ndarray:
    row_idx, term_idx, weights = _extract_sparse_entries(rows, terms)
    matrix = np.zeros((len(rows), len(terms)))
    matrix[row_idx, term_idx] = weights
    return matrix


def _select_candidates(
    documents: pa.Table, terms: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the first ``count`` documents in each group with identical weights for ``terms``."""
    row_idx, term_idx, weights = _extract_sparse_entries(documents, terms)
    signatures = np.bincount(
        row_idx,
        weights * np.random.default_rng(0).normal(size=len(terms))[term_idx],
        len(documents),
    )
    order = np.argsort(signatures, kind="stable")
    return np.sort(
        order[
            np.arange(len(order))
            - np.searchsorted(signatures[order], signatures[order])
            < count
        ]
    )


def _compute_top_k_hits(
    queries: pa.Table, documents: pa.Table, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rounded scores of each query's top ``count`` documents, breaking ties by lower index.

    Each hit is packed into one integer, its score in millionths followed by its reversed index, so larger is better.
    """
    terms = np.unique(pc.list_flatten(queries["dimensions"]))
    num_docs = len(documents)
    scale = 10**SCORE_DECIMALS
    query_matrix = _to_dense_matrix(queries, terms) * scale
    candidate_idx = _select_candidates(documents, terms, count)
    top_hits = np.full((len(queries), min(count, num_docs)), -1)
    for start in range(0, len(candidate_idx), _DOCUMENTS_PER_BLOCK):
        doc_idx = candidate_idx[start : start + _DOCUMENTS_PER_BLOCK]
        block = _to_dense_matrix(
            documents.select(["dimensions", "weights"]).take(doc_idx), terms
        )
        active_idx = np.flatnonzero(
            query_matrix @ block.max(axis=0) > top_hits.min(axis=1) // num_docs + 0.25
        )
        block_hits = np.rint(query_matrix[active_idx] @ block.T).astype(
            np.int64
        ) * num_docs + (num_docs - 1 - doc_idx)
        top_hits[active_idx] = np.partition(
            np.hstack([top_hits[active_idx], block_hits]), len(doc_idx)
        )[:, len(doc_idx) :]
    return (num_docs - 1 - top_hits % num_docs).ravel(), (
        top_hits // num_docs / scale
    ).ravel()


def find_top_matches(
    questions: DataFrame, documents: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` documents per question and collection, within the question's account.

    Both inputs hold unit vectors as ``dimensions`` and ``weights``; ``documents`` should be materialised.
    Ties are broken by ``doc_key``. Documents that score 0 are also ranked.
    """

    def search_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return pa.table({})
        results = []
        for collection in shard["collection"].unique():
            collection_docs = shard.filter(
                pc.equal(shard["collection"], collection)
            ).sort_by("doc_key")
            doc_idx, scores = _compute_top_k_hits(queries, collection_docs, count)
            query_ids = np.repeat(
                queries["query_id"].to_numpy(), min(count, len(collection_docs))
            )
            hits = collection_docs.select(doc_columns).take(doc_idx)
            results.append(
                hits.append_column("query_id", pa.array(query_ids)).append_column(
                    "score", pa.array(scores)
                )
            )
        return pa.concat_tables(results)

    query_key = ["account_id", "dimensions", "weights"]
    doc_columns = ["collection", "doc_key", "doc_text"]
    question_vectors = materialize(
        questions.select("message_id", *query_key), "questions"
    )
    distinct_queries = question_vectors.groupBy(*query_key).agg(
        F.min("message_id").alias("query_id")
    )
    tiles = cogroup_in_tiles(
        CogroupSide(distinct_queries, "query_id", QUERIES_PER_TILE),
        CogroupSide(
            documents.select("account_id", *doc_columns, "dimensions", "weights"),
            "doc_key",
            DOCUMENTS_PER_TILE,
        ),
        key="account_id",
    )
    shard_hits = tiles.applyInArrow(
        search_tile,
        f"{documents.select(*doc_columns).schema.toDDL()}, query_id long, score double",
    )
    top_hits = top_n_per_group(
        shard_hits,
        ["query_id", "collection"],
        [F.desc("score"), "doc_key"],
        count,
        "hit_rank",
    )
    message_query_ids = skew_join(question_vectors, distinct_queries, query_key).drop(
        "dimensions", "weights"
    )
    return skew_join(message_query_ids, top_hits, ["query_id"], "inner").drop(
        "query_id"
    )
