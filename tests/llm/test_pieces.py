"""Tests for the last-token table encoder and the decoder against the sentencepiece library."""

import hashlib
import random

import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import pieces, queries
from tallyweir.llm.word_cache import WordCache
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_physical_plan,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def encode(model):
    encoder = pieces.piece_encoder_factory(model)()
    return lambda texts: encoder(pa.array(texts, pa.string())).to_pylist()


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\nabe=-é", max_size=80), min_size=1, max_size=8
    )
)
def test_encode_matches_sentencepiece_on_arbitrary_text(encode, library, texts):
    assert encode(texts) == library.encode(texts)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_tied_scores(
    model, encode, library
):
    rng = random.Random(0)
    vocabulary = list(model.scores)
    texts = [
        "".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(10_000)
    ] + vocabulary
    texts += [
        f"{affix}{char * count}{affix}"
        for char in " =-.a*"
        for count in range(70)
        for affix in ("", "the")
    ]
    assert encode([*texts, "ab" * 100_000]) == library.encode([*texts, "ab" * 100_000])


def test_last_tokens_returns_last_token_of_every_prefix(model, library):
    text = "unbelievably   tokenised"
    last_tokens = pieces.PieceEncoder(model).last_tokens(f" {text}")
    assert last_tokens[2:] == [
        library.encode(text[:end])[-1] for end in range(1, len(text) + 1)
    ]


def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library):
    rng = random.Random(1)
    id_groups = [
        range(3),
        range(3, 259),
        range(3 + 0xC2, 3 + 0xF5),
        range(259, 32_000),
        [259, 28705, 3 + 32],
    ]
    id_lists = [
        [rng.choice(rng.choice(id_groups)) for _ in range(rng.randint(0, 7))]
        for _ in range(20_000)
    ]
    decoded = pieces.decode_batch(
        model, pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_full_cache_still_encodes_new_words():
    cache = WordCache(
        lambda words: pa.array([[len(word)] for word in words], pa.list_(pa.int32())),
        10,
    )
    for _ in range(2):
        assert cache.encode(pa.array([["a", "bb", "a"], []])).to_pylist() == [
            [1, 2, 1],
            [],
        ]
        assert cache.encode(pa.array([["cccc", "bb"]])).to_pylist() == [[4, 2]]


def test_fused_and_separate_encode_decode_handle_edge_case_rows(spark, model, library):
    docs = make_documents_df(spark, make_edge_case_rows())
    for result_df in (
        pieces.encode_and_decode(docs, model),
        pieces.decode(pieces.encode(docs, model), model),
    ):
        rows = result_df.collect()
        assert len(rows) == len(make_edge_case_rows())
        for row in rows:
            assert row.ids == library.encode(row.text or "", add_eos=True)
            assert (row.decoded, row.packed) == (library.decode(row.ids), "mine")


def test_handles_null_ids_and_empty_input(spark, model):
    ids_df = create_small_df(spark, [(None,), ([],), ([None, 272],)], "ids array<int>")
    assert [row.decoded for row in pieces.decode(ids_df, model).collect()] == [
        "",
        "",
        "the",
    ]
    assert pieces.encode_and_decode(make_documents_df(spark, []), model).collect() == []


def test_query_digests_match_sentencepiece_without_a_shuffle(spark, library):
    def compute_digests(text):
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return (
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = pd.read_parquet(f"{get_test_data_dir()}/documents.parquet")
    result_df = queries.encode_pieces(spark, get_test_data_dir())
    assert {row[0]: row[1:] for row in result_df.collect()} == dict(
        zip(docs["doc_id"], map(compute_digests, docs["text"]))
    )
    assert "Exchange" not in get_physical_plan(result_df)
