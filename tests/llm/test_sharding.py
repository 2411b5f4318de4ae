"""Tests for rendezvous hashing: weighted shard sizes, minimal reassignment, and contiguous slots."""

import math
import struct
import zlib
from collections import Counter

import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from tallyweir.llm import queries, sharding
from tallyweir.llm.sharding import equal_weights
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_physical_plan,
)


def reference_rendezvous_shard(key, weights):
    key_hash = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)

    def score(shard):
        state = 42
        for field in (
            struct.pack("<i", 0),
            struct.pack("<Q", key_hash),
            struct.pack("<i", shard),
        ):
            state = xxh64_intdigest(field, state)
        return weights[shard] / -math.log(((state >> 12) + 0.5) / 2**52)

    return max(weights, key=score)


def test_assigns_edge_case_rows_to_highest_scoring_shard_and_preserves_columns(spark):
    rows = make_edge_case_rows(10) + [(7, "hot")] * 40
    weights = {0: 1, 5: 2.5, 9: 1}
    docs = make_documents_df(spark, rows)
    sharded_df = sharding.assign_shards(docs, weights)
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        row.shard == reference_rendezvous_shard(row.doc_id, weights)
        and row.rank == "mine"
        for row in actual
    )
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    for shard in weights:
        slots, doc_ids = zip(
            *sorted((row.slot, row.doc_id) for row in actual if row.shard == shard)
        )
        assert slots == tuple(range(len(slots)))
        assert list(doc_ids) == sorted(
            doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = sharding.rendezvous_shard("id", {0: 1, 1: 3, 2: 0, 3: 4})
    fractions = {
        shard: count / 40_000
        for shard, count in spark.range(40_000).groupBy(shard_col).count().collect()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 3 / 8, 3: 4 / 8}, abs=0.01)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_weights(5), "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        (equal_weights(4) | {2: 3}, "to_shard", 2, 1 / 2 - 1 / 4),
    ],
)
def test_resharding_moves_minimal_rows(spark, after, side, shard, share):
    reassigned_counts = collect_row_counts(
        sharding.find_reassigned_rows(
            spark.range(20_000), equal_weights(4), after, "id"
        ),
        side,
    )
    assert reassigned_counts == pytest.approx({(shard,): 20_000 * share}, rel=0.06)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("id", weights)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharding.write_shards(
        spark.range(50), equal_weights(3), str(tmp_path / "out"), "id"
    )
    expected = Counter(
        (key, reference_rendezvous_shard(key, equal_weights(3))) for key in range(50)
    )
    assert (
        collect_row_counts(spark.read.parquet(str(tmp_path / "out")), "id", "shard")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(make_documents_df(spark, []), equal_weights(2)).collect()
        == []
    )


def test_query_computes_document_sizes_without_python_udfs(spark):
    result_df = queries.shard_documents(spark, get_test_data_dir())
    joined = result_df.toPandas().merge(
        pd.read_parquet(f"{get_test_data_dir()}/documents.parquet"), how="outer"
    )
    assert list(joined["size"]) == [len(text.encode()) + 1 for text in joined["text"]]
    assert list(joined["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in joined["text"]
    ]
    assert set(joined["shard"]) == set(range(16)) and set(
        joined.query("shard != grown_shard")["grown_shard"]
    ) == {16}
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Window" not in get_physical_plan(result_df)
