"""Tests for exact and approximate search against brute-force results, and for the index lifecycle."""

import os

import numpy as np
import pytest

from tallyweir.operators import similar_amounts
from tallyweir.operators.ledger import clean_ledger
from tallyweir.plans.advice import embed_documents_neural
from tallyweir.search import dense, ranking
from tallyweir.sources.tables import create_small_df
from tests.builders import make_ledger_entry, table
from tests.costs import cost_of


def test_similar_amounts_match_brute_force_across_magnitudes(spark):
    amounts_cents = np.random.default_rng(0).lognormal(7, 4, 400).astype(np.int64)
    rows = [
        make_ledger_entry(entry_id, "2025-01-01", "A", -cents / 100)
        for entry_id, cents in enumerate(amounts_cents.tolist())
    ]
    debits_df = clean_ledger(table(spark, "bank_transactions", rows))
    result = similar_amounts.find_similar_debits(
        debits_df, debits_df, tolerance_pct=40, shown=2
    ).collect()
    matches = [
        np.flatnonzero(
            (100 * amounts_cents >= 60 * cents) & (100 * amounts_cents <= 140 * cents)
        )
        for cents in amounts_cents
    ]
    expected = [
        (entry_id, len(match_ids), match_id)
        for entry_id, match_ids in enumerate(matches)
        for match_id in match_ids[:2]
    ]
    assert [
        (row["entry_id"], row["similar_count"], row["match_entry_id"])
        for row in sorted(result)
    ] == expected


def test_tiled_sparse_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "DOCUMENTS_PER_TILE", 100)
    monkeypatch.setattr(ranking, "QUERIES_PER_TILE", 2)
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (560, 9)) * (
        rng.random((560, 9)) < np.geomspace(0.6, 0.005, 9)
    )
    vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30
    )
    rows = [
        (i, 1, "c", "", np.flatnonzero(v).tolist(), v[v > 0].tolist())
        for i, v in enumerate(vectors)
    ]
    schema = "{} long, account_id int, collection string, doc_text string, dimensions array<int>, weights array<double>"
    queries_df = create_small_df(spark, rows[500:], schema.format("message_id"))
    result_df = ranking.find_top_matches(
        queries_df, create_small_df(spark, rows[:500], schema.format("doc_key")), 4
    )
    expected = np.argsort(
        -(vectors[500:] @ vectors[:500].T).round(6), axis=1, kind="stable"
    )[:, :4]
    assert (
        result_df.toPandas().sort_values(["message_id", "hit_rank"])["doc_key"].tolist()
        == expected.ravel().tolist()
    )


def collect_neighbours(spark, embeddings):
    df = table(
        spark,
        "embeddings",
        [{"vec_id": i, "embedding": values} for i, values in enumerate(embeddings)],
    )
    return (
        dense.find_nearest_neighbours(dense.filter_valid_vectors(df))
        .toPandas()
        .sort_values(["query_id", "hit_rank"])
    )


def test_dense_search_meets_recall_target_with_duplicate_zero_and_invalid_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(dense, "TILE_ROWS", 64)
    matrix = np.random.default_rng(2).normal(size=(600, 64)).astype(np.float32)
    matrix[:100], matrix[100] = matrix[0], 0
    result = collect_neighbours(
        spark, [*matrix.tolist(), None, [1.0], [np.nan] * 64, [None] + [1.0] * 63]
    )
    normalized = matrix / (
        np.linalg.norm(matrix.astype(float), axis=1, keepdims=True) + 1e-10
    )
    scores = normalized @ normalized.T
    np.fill_diagonal(scores, -np.inf)
    assert result["query_id"].tolist() == np.repeat(range(600), 8).tolist()
    assert not result.duplicated(["query_id", "match_id"]).any()
    assert np.allclose(
        result["score"], scores[result["query_id"], result["match_id"]], atol=1e-9
    )
    assert (
        result["score"] >= np.sort(scores)[result["query_id"], -8] - 1e-9
    ).mean() >= 0.9


def test_unclustered_vectors_are_not_shuffled_once_per_leaf(spark, monkeypatch):
    monkeypatch.setattr(dense, "LEAF_ROWS", 16)
    matrix = np.random.default_rng(4).normal(size=(2000, 64)).astype(np.float32)
    matrix[:20], matrix[20] = matrix[0], 0
    with cost_of(spark) as cost:
        result = collect_neighbours(spark, matrix.tolist())
    normalized = matrix / (
        np.linalg.norm(matrix.astype(float), axis=1, keepdims=True) + 1e-10
    )
    scores = (normalized @ normalized.T).round(12)
    np.fill_diagonal(scores, -np.inf)
    assert (
        result["match_id"].tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :8].ravel().tolist()
    )
    assert cost.shuffled_rows < 100 * len(matrix)


def test_comparisons_per_query_grow_sublinearly_on_clustered_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(dense, "LEAF_ROWS", 40)
    monkeypatch.setattr(dense, "FAN_OUT", 32)
    rng = np.random.default_rng(3)
    avg_comparisons = []
    for num_clusters in (50, 200, 800):
        matrix = np.repeat(
            rng.normal(size=(num_clusters, 64)), 20, axis=0
        ) + rng.normal(0, 0.2, (20 * num_clusters, 64))
        vectors_df = create_small_df(
            spark, enumerate(matrix.tolist()), "vec_id long, point array<float>"
        )
        index = dense.KMeansTreeIndex.build(vectors_df)
        members_df = index.filed.selectExpr("cell", "vec_id as other")
        pairs_df = index.visits(vectors_df, index.beam_for(8, 0.96)).join(
            members_df, "cell"
        )
        total_pairs, same_cluster_pairs = pairs_df.selectExpr(
            "count(*)", "count_if(vec_id div 20 = other div 20)"
        ).first()
        assert len(index.levels) >= 2 and same_cluster_pairs >= 0.9 * 20 * len(matrix)
        avg_comparisons.append(total_pairs / len(matrix))
    assert (
        avg_comparisons[1] <= 1.5 * avg_comparisons[0]
        and avg_comparisons[2] <= 2.5 * avg_comparisons[0]
    ), avg_comparisons
    assert max(avg_comparisons) <= 4 * dense.LEAF_ROWS


@pytest.mark.parametrize("count", [0, 1, 3])
def test_dense_search_with_few_vectors_returns_all_others(spark, count):
    assert len(collect_neighbours(spark, np.eye(64)[:count].tolist())) == count * (
        count - 1
    )


def test_sentence_model_is_loaded_from_table(spark):
    result = embed_documents_neural(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    ).toPandas()
    vectors = np.vstack(result["embedding"])
    assert set(result["backend"]) == {"sentence_model"} and vectors.shape[1] == 64
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    assert len(np.unique(vectors, axis=0)) > len(result) / 2
