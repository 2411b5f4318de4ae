"""Tests for the noisy-OR toxicity model trained on document-level labels. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tallyweir.llm import queries, toxicity
from tallyweir.llm.training import sample_labelled_texts
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    generate_text,
)

TOXIC_WORDS = ("blorp", "snargle", "fumwit")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng):
    return f"{generate_text(rng, rng.randint(0, 80))} {rng.choice(TOXIC_WORDS)} {generate_text(rng, rng.randint(0, 80))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (1000 + i, generate_toxic_text(rng) if i % 5 == 0 else generate_text(rng, 80))
        for i in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (999, 1),
    ]
    return toxicity.fit(
        make_documents_df(spark, rows + make_edge_case_rows(10)),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_toxic_text(rng) if doc_id % 2 else generate_text(rng, 200))
        for doc_id in range(200)
    ]
    scored_rows = toxicity.score(make_documents_df(spark, rows), model).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored_rows]) >= 0.99


def test_returns_toxic_sentence_spans_including_at_end_of_long_text(spark, model):
    text = f"Héé 🙂 an. You BLORP on!\n{generate_text(random.Random(2), 30_000)}\nthe 3.5 snargle"
    (row,) = toxicity.score(make_documents_df(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.offending] == [
        "You BLORP on",
        "the 3.5 snargle",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    low_confidence_model = model._replace(weights=model.weights * 0.7)
    texts = ["er blorp", "an fumwit re", "he on", "er blorp. an fumwit re! he on"]
    scored_df = toxicity.score(
        make_documents_df(spark, enumerate(texts)), low_confidence_model
    )
    *sentence_scores, doc_score = (
        row.score for row in scored_df.sort("doc_id").collect()
    )
    assert (
        doc_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))
        and max(sentence_scores) < doc_score < 1
    )


def test_edge_case_texts_are_non_toxic_and_blank_texts_score_zero(spark, model):
    rows = toxicity.score(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.predicted == 0 and row.offending == [] for row in rows
    )
    assert all((row.score == 0) == (not (row.text or "").strip()) for row in rows)


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark):
    rng = random.Random(3)
    benign_text = generate_text(rng, 300, "de")
    near_duplicates = [
        (f"{benign_text} {generate_text(rng, 4)} blorp", 1) for _ in range(60)
    ]
    rows = (
        near_duplicates
        + [(generate_toxic_text(rng), 1) for _ in range(60)]
        + [(generate_text(rng, 80), 0) for _ in range(300)]
    )
    texts, labels = zip(*rows)
    fitted_model = toxicity.fit(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, enumerate(labels), LABEL_SCHEMA),
    )
    scored_df = toxicity.score(
        make_documents_df(spark, [(0, benign_text), (1, near_duplicates[0][0])]),
        fitted_model,
    )
    assert collect_row_counts(scored_df, "doc_id", "predicted") == {
        (0, 0): 1,
        (1, 1): 1,
    }


def test_sample_excludes_conflicting_and_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    labels_df = create_small_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, 2), (4, None), (None, 1), (5, 0)],
        LABEL_SCHEMA,
    )
    assert collect_row_counts(
        sample_labelled_texts(
            docs_df, labels_df, "toxic", 10, 0, "doc_id", "text"
        ).rows,
        "*",
    ) == {(1, "a"): 1, (0, ""): 1}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, "blorp")])
    fitted_model = toxicity.fit(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
    assert collect_row_counts(toxicity.score(docs_df, fitted_model), "predicted") == {
        (0,): 1
    }
    assert toxicity.score(make_documents_df(spark, []), fitted_model).collect() == []


def test_score_toxicity_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tmp_path
):
    data_dir = get_test_data_dir("sf0.1")
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels_pdf["in_fold"] = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels_pdf["doc_id"]
    ]
    labels_pdf.assign(
        toxic=labels_pdf["toxic"] ^ labels_pdf["in_fold"].astype(int)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored_pdf = queries.score_toxicity(spark, str(tmp_path)).toPandas()
    assert (
        scored_pdf["score"].between(0, 1).all()
        and (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)).all()
    )
    held_out_pdf = scored_pdf.merge(labels_pdf).query("in_fold")
    positive_rates = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert (
        held_out_pdf["held_out"].all()
        and positive_rates[0] <= 0.01
        and positive_rates[1] >= 0.9
    )
    # Some low-quality documents are labelled toxic even though their text no longer contains a toxic word.
    assert held_out_pdf.query("toxic == 1 and quality == 1")["predicted"].mean() >= 0.95
