"""Tests for the size-limited samples used to train the classifiers."""

import re
from itertools import accumulate

from pyspark.sql import functions as F

from tallyweir.llm.training import sample_labelled_texts, limit_sample_bytes
from tallyweir.sources.scratch import materialize
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import collect_row_counts, make_documents_df, get_physical_plan

LABEL_SCHEMA = "doc_id long, mark int"


def test_duplicate_doc_ids_do_not_exceed_sample_limit(spark):
    docs_df = make_documents_df(
        spark, [(1, f"version {i}") for i in range(50)] + [(2, "other")]
    )
    sample = sample_labelled_texts(
        docs_df,
        create_small_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA),
        "mark",
        10,
        0,
        "doc_id",
        "text",
    )
    assert collect_row_counts(sample.rows, "label") == {(1,): 5, (0,): 1}


def test_byte_limit_selects_untruncated_texts_in_hash_order_per_label(spark):
    rows = [(int(i % 9 == 0), f"{i} {'é' * (i % 30)}") for i in range(300)] + [
        (1, "x" * 251)
    ]
    sample_df = materialize(
        create_small_df(spark, rows, "label int, text string").repartition(3), "sample"
    )
    sorted_rows = sample_df.orderBy(F.xxhash64("text")).collect()
    expected = {}
    for label in (0, 1):
        texts = [
            row.text
            for row in sorted_rows
            if row.label == label and len(row.text.encode()) <= 250
        ]
        cumulative_bytes = accumulate(len(text.encode()) for text in texts)
        expected |= {
            (label, text): 1
            for text, total in zip(texts, cumulative_bytes)
            if total <= 1000
        }
    assert (
        collect_row_counts(limit_sample_bytes(sample_df, 2000), "label", "text")
        == expected
        and 20 < len(expected) < 100
    )


def test_shuffle_by_label_excludes_text_column(spark, capsys):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(40)]
    )
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id < 4)) for doc_id in range(40)], LABEL_SCHEMA
    )
    sample_df = limit_sample_bytes(
        sample_labelled_texts(docs_df, labels_df, "mark", 20, 0, "doc_id", "text").rows,
        1000,
    )
    sample_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert "hashpartitioning(label" in get_physical_plan(sample_df) and exchange_inputs
    assert not any("text#" in columns for columns in exchange_inputs)
