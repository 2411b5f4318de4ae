"""Tests for the minimal perfect hash, and for exact deduplication against reference SQL."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyweir.llm import exact_dedup, queries
from tallyweir.llm.exact_dedup import DigestIndex
from tallyweir.llm.perfect_hash import NO_SLOT, build_perfect_hash, lookup_slots
from tallyweir.llm.rows import select_by_locators, row_locator
from tallyweir.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_physical_plan,
)

DUPLICATE_ROWS = [
    (200, "a b"),
    (201, "ab"),
    (300, " a\tb"),
    (301, "a\n\nb"),
    (202, "a\xa0b"),
    (203, "AB"),
    (None, "a  b"),
]


def run_reference_sql(table):
    connection = duckdb.connect()
    connection.register("documents", table)
    return connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()


def make_random_digests(count, seed=0):
    return np.random.default_rng(seed).integers(2**64, size=(count, 4), dtype=np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 20_000])
def test_hash_is_minimal_perfect_and_compact(count):
    digests = make_random_digests(count)
    digests[: count // 2, :3] = 0
    perfect_hash = build_perfect_hash(digests)
    assert sorted(lookup_slots(perfect_hash, digests)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 64


def test_unknown_digests_often_get_a_slot_and_duplicate_digests_raise():
    assert (
        lookup_slots(
            build_perfect_hash(make_random_digests(1000)), make_random_digests(1000, 1)
        )
        != NO_SLOT
    ).mean() > 0.5
    with pytest.raises(ValueError, match="not distinct"):
        build_perfect_hash(np.zeros((2, 4), np.uint64))


@pytest.mark.parametrize("history", ["true", "false", "doc_id < 250"])
def test_result_is_independent_of_history_predicate(spark, monkeypatch, history):
    monkeypatch.setattr(exact_dedup, "_PROBES_PER_TASK", 20)
    bulk_rows = [(1000 + i, f"text {i % 150}") for i in range(200)] + [
        (150, "hot")
    ] * 100
    docs = make_documents_df(spark, make_edge_case_rows() + DUPLICATE_ROWS + bulk_rows)
    result_df = exact_dedup.find_duplicates(docs, F.expr(history), digests_per_shard=3)
    actual_df = result_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    assert_same_rows(
        actual_df, run_reference_sql(docs.select("doc_id", "text").toArrow())
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents_df(
        spark,
        [
            *DUPLICATE_ROWS,
            (5, "x"),
            (5, "x"),
            (5, "y"),
            (None, "z"),
            (None, "z"),
            (8, None),
            (9, ""),
        ],
    )
    deduped_df = exact_dedup.drop_duplicates(docs)
    expected = [
        (300, " a\tb"),
        (202, "a\xa0b"),
        (203, "AB"),
        (5, "x"),
        (5, "y"),
        (None, "z"),
        (8, None),
    ]
    assert (
        collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)
        and deduped_df.dtypes == docs.dtypes
    )


def test_select_by_locators_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(0, 9, 1, 3).selectExpr("id as doc_id", "string(id) as text")
    locators_df = materialize(
        docs.select(row_locator("doc_id", "text").alias("locator")), "wanted"
    )
    assert (
        get_physical_plan(
            select_by_locators(docs, locators_df, "doc_id", "text")
        ).count("Exchange")
        == 2
    )


def test_saved_index_deduplicates_incremental_loads(spark, tmp_path):
    exact_dedup.build_index(
        make_documents_df(spark, [(1, "old"), (2, "o ld"), (3, "gone")])
    ).save(str(tmp_path))
    saved_index = DigestIndex.load(spark, str(tmp_path))
    new_docs = make_documents_df(
        spark, [(2, "o ld"), (4, "o l d  "), (5, "new"), (6, "n ew")]
    )
    actual = collect_row_counts(
        exact_dedup.find_duplicates_against_index(new_docs, saved_index),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(
        [(2, 2, 4, False), (4, 2, 4, False), (5, 6, 2, False), (6, 6, 2, True)]
    )
    updated_entries = exact_dedup.build_index(new_docs, saved_index).entries()
    assert collect_row_counts(
        updated_entries, "winner.locator.doc_id", "copies"
    ) == Counter([(2, 4), (3, 1), (6, 2)])


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    docs = spark.read.parquet(f"{get_test_data_dir()}/documents.parquet").toArrow()
    assert_same_rows(
        queries.find_exact_duplicates(spark, get_test_data_dir()),
        run_reference_sql(docs),
    )
