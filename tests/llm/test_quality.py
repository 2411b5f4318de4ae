"""Tests for random indexing against brute force, MLP gradients, calibration, and held-out accuracy."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyweir.llm import quality, queries, random_indexing
from tallyweir.llm.training import sigmoid
from tallyweir.llm.words import split_words
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def hashes_of(text):
    return split_words(pa.array([text]), verbatim=True).hashes


def test_context_vectors_equal_sum_of_neighbour_index_vectors(spark):
    texts = ["a b c a d", "", "c", "b a e e"]
    vocabulary = hashes_of("a b c")
    expected = np.zeros((4, 16))
    for words in map(hashes_of, texts):
        for pos, word in enumerate(words):
            neighbours = np.concatenate(
                [words[max(pos - 2, 0) : pos], words[pos + 1 : pos + 3]]
            )
            for indices, signs in random_indexing.index_vector_entries(neighbours, 16):
                np.add.at(expected[[*vocabulary, word].index(word)], indices, signs)
    texts_df = make_documents_df(spark, enumerate(texts), partitions=2).select("text")
    assert (
        random_indexing.compute_context_vectors(texts_df, vocabulary, 16, 2) == expected
    ).all()


def test_words_in_similar_contexts_get_similar_vectors(spark):
    texts = [f"my old {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we pay tax every year"
    ]
    model = random_indexing.train_word_vectors(
        make_documents_df(spark, enumerate(texts * 5))
    )
    cat, dog, tax = model.vectors[
        pd.Index(model.words).get_indexer(hashes_of("cat dog tax"))
    ]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.5


def test_out_of_vocabulary_words_are_distinguished_by_context(spark):
    texts = [f"my old {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we pay tax every year"
    ]
    model = random_indexing.train_word_vectors(
        make_documents_df(spark, enumerate(texts)), vocabulary_size=4
    )
    assert set(model.words) == set(hashes_of("my old sleeps here"))
    cat, dog, tax = random_indexing.pool_embeddings(
        model, pa.array(["cat", "dog", "tax"])
    )[:, : model.vectors.shape[1]]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.5


def test_duplicate_texts_do_not_skew_vocabulary(spark):
    texts = ["sun and rain", "rain or sun", "rain or sun"] + [
        "one much copied text"
    ] * 50
    model = random_indexing.train_word_vectors(
        make_documents_df(spark, enumerate(texts)), vocabulary_size=2
    )
    assert set(model.words) == set(hashes_of("sun rain"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = quality.MlpNetwork(
        *(rng.normal(size=shape) for shape in ((3, 5), 5, 5, 1))
    )
    inputs = rng.normal(size=(20, 3))
    labels = rng.integers(2, size=20)
    deltas = [1e-6 * rng.normal(size=weights.shape) for weights in network]

    def loss(sign):
        perturbed = quality.MlpNetwork(
            *(weights + sign * delta for weights, delta in zip(network, deltas))
        )
        logits = perturbed.logits(inputs)
        squared_norm = (
            np.square(perturbed.hidden).sum() + np.square(perturbed.output).sum()
        )
        return (
            np.logaddexp(0, logits) - labels * logits
        ).mean() + 0.1 * squared_norm / 2

    analytic_change = sum(
        (gradient * delta).sum()
        for gradient, delta in zip(network.gradients(inputs, labels, 0.1), deltas)
    )
    assert (loss(1) - loss(-1)) / 2 == pytest.approx(analytic_change, rel=1e-5)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert quality.fit_temperature(
        3 * logits, labels, np.ones(len(logits))
    ) == pytest.approx(3, rel=0.06)


def test_classifier_detects_corrupted_text_and_scores_edge_case_rows(spark):
    rng = random.Random(2)
    # Corrupt texts deliberately to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:9] * 9)),
    ]
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(600)]
    rows = [
        (1000 + i, text if i % 2 else corruptions[i % 3](text))
        for i, text in enumerate(texts)
    ]
    labels = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id, _ in rows[:400]]
        + [(0, 0), (None, 1), (4, None)],
        LABEL_SCHEMA,
    )
    docs = make_documents_df(spark, rows + make_edge_case_rows())
    scored_rows = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(scored_rows) == 600 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.doc_id % 2
                for row in scored_rows
                if (row.doc_id or 0) >= 1400
            ]
        )
        >= 0.98
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_single_class_gives_smoothed_prior_and_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    empty_df = make_documents_df(spark, [])
    labels = create_small_df(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    untrained_model = quality.fit(empty_df, labels)
    assert quality.score(empty_df, untrained_model).collect() == []
    for model, prior in (
        (untrained_model, 0.5),
        (quality.fit(docs, labels, vectors=untrained_model.vectors), 0.75),
    ):
        assert [row.score for row in quality.score(docs, model).collect()] == [
            prior,
            prior,
        ]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = pd.read_parquet(f"{get_test_data_dir()}/labels.parquet")
    labels["in_fold"] = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels["doc_id"]
    ]
    labels.assign(quality=labels["quality"] ^ labels["in_fold"].astype(int)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_test_data_dir()}/documents.parquet"
    )
    held_out = (
        queries.score_quality(spark, str(tmp_path))
        .toPandas()
        .merge(labels)
        .query("in_fold")
    )
    assert (
        held_out["held_out"].all()
        and (held_out["predicted"] == held_out["quality"]).mean() >= 0.97
    )
    assert np.square(held_out["score"] - held_out["quality"]).mean() < 0.03
