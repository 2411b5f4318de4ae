"""Tests that retrying a task that fails mid-partition leaves results unchanged and writes no extra records."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyweir.llm import (
    decontamination,
    exact_dedup,
    sharding,
    simhash,
    token_files,
    warc,
)
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import collect_row_counts, make_edge_case_rows, generate_text

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BENCHMARK_ITEM = generate_text(random.Random(0), 30)


def fail_first_attempt(df):
    """Return the same rows, but fail the first attempt of every task that reads them after three batches."""

    def inject_failure(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a lost task, made up for the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture
def docs(spark, tmp_path):
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(40)] + [BENCHMARK_ITEM]
    rows = [(1000 + i, rng.choice(texts)) for i in range(120)] + make_edge_case_rows(
        500
    )
    create_small_df(spark, rows, "doc_id long, text string").repartition(
        2
    ).write.parquet(f"{tmp_path}/documents")
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "8")
    yield spark.read.parquet(f"{tmp_path}/documents")
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def assign_four_shards(docs):
    return sharding.assign_shards(docs, sharding.equal_weights(4))


def flag_the_item(docs):
    benchmark_df = create_small_df(
        docs.sparkSession, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    return decontamination.flag_contaminated(docs, benchmark_df)


@pytest.mark.parametrize(
    "operator",
    [
        assign_four_shards,
        exact_dedup.find_duplicates,
        simhash.drop_near_duplicates,
        flag_the_item,
    ],
)
def test_results_are_unchanged_after_task_retry(docs, operator):
    assert collect_row_counts(
        operator(fail_first_attempt(docs)), "*"
    ) == collect_row_counts(operator(docs), "*")


def test_archives_contain_each_page_exactly_once_after_task_retry(
    spark, docs, tmp_path
):
    pages_df = docs.select(
        F.col("doc_id").alias("page_id"),
        F.lit("about:blank").alias("url"),
        docs.text.alias("html"),
    )
    warc.archive_pages(fail_first_attempt(pages_df), f"{tmp_path}/archives")
    records_df = warc.resolve_revisits(warc.read_records(spark, f"{tmp_path}/archives"))
    expected = Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in docs.collect()
    )
    assert collect_row_counts(records_df, "page_id", "payload_bytes") == expected


def test_token_files_have_no_gaps_or_overlaps_after_write_task_retry(
    spark, docs, tmp_path
):
    def write_and_checksum(name, fail_on_call):
        def create_encoder():
            calls = []

            def encode(texts):
                calls.append(len(texts))
                if (
                    len(calls) == fail_on_call
                    and TaskContext.get().attemptNumber() == 0
                ):
                    raise OSError("a lost task, made up for the test")
                return pa.array(
                    [list(text.encode()) for text in texts.to_pylist()],
                    pa.list_(pa.int32()),
                )

            return encode

        token_files.write_tokens(docs, f"{tmp_path}/{name}", create_encoder, 256)
        tokens_df = token_files.read_tokens(spark, f"{tmp_path}/{name}").drop("part")
        return collect_row_counts(token_files.compute_checksums(tokens_df), "*")

    assert write_and_checksum("retried", 4) == write_and_checksum("unbroken", None)
