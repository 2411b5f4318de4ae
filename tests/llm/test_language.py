"""Tests for GRU gradients and for language identification on held-out and edge-case texts."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tallyweir.llm import gru, language, queries
from tallyweir.llm.training import balanced_sample
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, 80, lang)) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(None, "no label"), ("xx", None), ("yy", "123")]
    return language.fit(create_small_df(spark, rows, LABELLED_TEXT_SCHEMA), steps=60)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 4, rng, np.float64)
    classes = np.array([0, 2, 1, 2])
    symbols = rng.integers(5, size=(9, 4))
    symbols[6:, 1] = symbols[1:, 2] = gru.PAD

    def loss(weights):
        true_class_probs = gru.position_probabilities(
            gru.GruNetwork(*weights), symbols
        )[:, classes, np.arange(4)]
        return -np.log(true_class_probs[symbols != gru.PAD]).mean()

    for i, gradient in enumerate(gru.gradients(network, symbols, classes)):
        delta = 1e-6 * rng.normal(size=gradient.shape) * (i > 0 or network.inputs != 0)
        weights_plus, weights_minus = (
            [*network[:i], network[i] + sign * delta, *network[i + 1 :]]
            for sign in (1, -1)
        )
        assert (loss(weights_plus) - loss(weights_minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_gru_ignores_padding_and_is_bidirectional():
    network = gru.init_network(2, 4, np.random.default_rng(1))
    unpadded, padded, different_suffix = (
        gru.position_probabilities(network, np.array(symbols)[:, None])
        for symbols in ([1, 2, 3], [1, 2, 3, gru.PAD, gru.PAD], [1, 2, 9])
    )
    assert np.allclose(unpadded, padded[:3]) and not padded[3:].any()
    assert not np.allclose(unpadded[0], different_suffix[0])


def test_edge_case_texts_get_a_known_language_unless_they_have_no_letters(spark, model):
    rows = language.predict_language(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert model.languages == ["de", "en", "ru"] and len(rows) == len(
        make_edge_case_rows()
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_full_text_and_spans_mark_language_boundaries(spark, model):
    rng = random.Random(1)
    ru_text = generate_text(rng, 300, "ru")
    de_text = generate_text(rng, 3000, "de")
    docs = make_documents_df(spark, [(1, ru_text + de_text), (2, None)])
    mixed_row, null_row = (
        language.add_language_spans(language.predict_language(docs, model), model)
        .orderBy("doc_id")
        .collect()
    )
    de_fraction = len(de_text.encode()) / len((ru_text + de_text).encode())
    assert (mixed_row.lang_pred, mixed_row.score, null_row.spans) == (
        "de",
        pytest.approx(de_fraction, abs=0.03),
        [],
    )
    labels = [
        span.lang for span in mixed_row.spans for _ in range(span.start, span.end)
    ]
    assert (
        np.mean(np.array(labels) == ["ru"] * len(ru_text) + ["de"] * len(de_text))
        > 0.98
    )


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts_in_one_pass(spark, model):
    rng = random.Random(2)
    mixed_text = " ".join(
        generate_text(rng, 300 if lang == "ru" else 500, lang) for lang in SYLLABLES
    )
    docs = make_documents_df(
        spark, [(1, generate_text(rng, 30)), (2, "12 34"), (3, None), (4, mixed_text)]
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [row.doc_id for row in filtered_df.collect()] == [
        1
    ] and filtered_df.dtypes == docs.dtypes


def test_filter_keeps_bilingual_text_with_foreign_quotation(spark, model):
    rng = random.Random(3)
    text = " ".join(
        generate_text(rng, 900, lang)[:length]
        for lang, length in (("en", 3000), ("de", 3000), ("ru", 350))
    )
    (row,) = language.predict_language(
        language.filter_by_language_score(make_documents_df(spark, [(1, text)]), model),
        model,
    ).collect()
    assert row.lang_pred in ("en", "de") and row.score < 0.5


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("de", "ja")], ("de", 1.0))]
)
def test_fit_handles_empty_or_single_row_training_set(spark, rows, expected):
    fitted_model = language.fit(create_small_df(spark, rows, LABELLED_TEXT_SCHEMA))
    assert collect_row_counts(
        language.predict_language(
            make_documents_df(spark, [(1, "text")]), fitted_model
        ),
        "lang_pred",
        "score",
    ) == {expected: 1}
    assert (
        language.predict_language(make_documents_df(spark, []), fitted_model).collect()
        == []
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label_expr = "if(id < 5, 'rare', if(id < 900, 'some', 'most')) as label"
    df = spark.range(9000).selectExpr(label_expr, "least(id, 6000) as x")
    sample, repartitioned_sample = (
        collect_row_counts(balanced_sample(input_df, ["x"], 90, 0).rows, "*")
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample and set(sample.values()) == {1}
    assert pd.Series(label for label, _ in sample).value_counts().to_dict() == {
        "most": 30,
        "some": 30,
        "rare": 5,
    }


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = pd.read_parquet(f"{get_test_data_dir()}/documents.parquet")
    docs["in_fold"] = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs["doc_id"]
    ]
    docs.assign(lang=docs["lang"].mask(docs["in_fold"], "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = (
        queries.identify_languages(spark, str(tmp_path))
        .toPandas()
        .merge(docs, how="outer")
    )
    assert (predictions["held_out"] == predictions["in_fold"]).all() and set(
        predictions["lang_pred"]
    ) == set(docs["lang"])
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() >= 0.98
