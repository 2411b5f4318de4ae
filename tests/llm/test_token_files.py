"""Tests for token datasets: contents compared with the tokenizers library, and Parquet file layout."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm import queries, token_files
from tallyweir.llm.token_files import TokenFileLayout
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain():
    return make_reference_encoder(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return token_files.tokenizer_encoder_factory(
        queries.tokenizer_path(queries.WORD_TOKENIZER)
    )


@pytest.fixture(scope="module")
def kernel(encoder):
    return encoder()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.text(" \t\n`'.,!sΣaZ1́\xa0\x1f"), min_size=1, max_size=8
    )
)
def test_per_word_encoding_matches_reference_tokenizer(kernel, plain, texts):
    assert kernel(pa.array(texts)).to_pylist() == list(map(plain, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encode_batch = token_files.tokenizer_encoder_factory(
        queries.tokenizer_path("byte_bpe_50k.json")
    )()
    assert encode_batch(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == list(
        map(make_reference_encoder("byte_bpe_50k.json"), EDGE_CASE_TEXTS[1:])
    )


def test_edge_case_rows_form_contiguous_token_stream_ordered_by_doc_id(
    spark, tmp_path, encoder, plain
):
    rows = make_edge_case_rows()
    path = str(tmp_path / "out")
    token_files.write_tokens(
        make_documents_df(spark, rows),
        path,
        encoder,
        1,
        TokenFileLayout(text_bytes_per_file=60_000),
    )
    token_rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in token_rows) == Counter(
        (doc_id, *plain(text), 1) for doc_id, text in rows
    )
    assert [row.doc_id for row in token_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows),
    ][:-1]
    assert token_files.read_manifest(spark, path).count() > 2

    stream = [token for row in token_rows for token in row.ids]
    for start, end in (
        (len(stream) - 150, len(stream) - 3),
        (5, 6),
        (len(stream), len(stream) + 9),
    ):
        range_rows = (
            token_files.read_token_range(spark, path, start, end)
            .orderBy("start")
            .collect()
        )
        assert [token for row in range_rows for token in row.ids] == stream[start:end]


@pytest.mark.parametrize(
    ("encoding", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoder, plain, encoding, used
):
    rng = random.Random(0)
    path = str(tmp_path / "out")
    texts = [generate_text(rng, 100) for _ in range(600)]
    layout = TokenFileLayout(
        encoding, row_group_bytes=32 << 10, page_bytes=4 << 10, rows_per_page=16
    )
    token_files.write_tokens(
        make_documents_df(spark, enumerate(texts)), path, encoder, 1, layout
    )

    (parquet_file,) = Path(path, "tokens").glob("*.parquet")
    metadata = pq.read_metadata(parquet_file)
    row_groups = [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert len(row_groups) > 2 and bounds == sorted(bounds)
    assert all(used in group.column(4).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )

    filtered_df = token_files.read_tokens(spark, path).where("doc_id = 333")
    assert filtered_df.first().ids == [
        *plain(texts[333]),
        1,
    ] and "EqualTo(doc_id,333)" in get_physical_plan(filtered_df)
    assert "array<int>" not in get_physical_plan(
        token_files.read_tokens(spark, path).drop("ids")
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, encoder
):
    token_files.write_tokens(make_documents_df(spark, []), str(tmp_path), encoder, 1)
    assert (
        token_files.compute_checksums(
            token_files.read_tokens(spark, str(tmp_path))
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        token_files.write_tokens(
            make_documents_df(spark, []), str(tmp_path), encoder, 1
        )


def test_export_token_ids_returns_offsets_and_checksums(spark, plain):
    docs_pdf = pd.read_parquet(f"{get_test_data_dir()}/documents.parquet").sort_values(
        "doc_id"
    )
    token_ids = [[*plain(text), 1] for text in docs_pdf["text"]]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = zip(
        docs_pdf["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sorted(
        map(tuple, queries.export_token_ids(spark, get_test_data_dir()).collect())
    ) == list(expected)
