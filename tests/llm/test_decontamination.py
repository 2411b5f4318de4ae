"""Tests for detecting verbatim and edited benchmark items, and for alignment against a reference Smith-Waterman."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyweir.llm import decontamination, queries
from tallyweir.llm.words import split_words
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    generate_text,
)


def make_items_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1))
    for row, item_word in enumerate(item, 1):
        for column, passage_word in enumerate(passage, 1):
            diagonal = scores[row - 1, column - 1] + (
                1 if item_word == passage_word else -0.5
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] - 0.5,
                scores[row, column - 1] - 0.5,
            )
    return scores.max()


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_split_words_returns_offsets_and_equal_hashes_for_equal_words():
    texts = ["Éte, ÉTE; eté 42x", "", "...", "汉字 ab ba " + "z" * 1000]
    words = split_words(pa.array(texts))
    actual = [
        "\n".join(texts)[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert actual == ["Éte", "ÉTE", "eté", "42x", "汉", "字", "ab", "ba", "z" * 1000]
    assert list(words.first) == [0, 4, 4, 4, 9]
    assert list(pd.factorize(words.hashes)[0]) == [0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert len(set(split_words(pa.array(texts), verbatim=True).hashes)) == 12


def test_smith_waterman_matches_reference_and_returns_minimal_spans():
    rng = np.random.default_rng(0)
    items = rng.integers(2, 7, (60, 12), np.uint64)
    passages = rng.integers(2, 7, (60, 30), np.uint64)
    for item, passage, score, start, end in zip(
        items, passages, *decontamination.smith_waterman(items, passages)
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
        narrower_spans = passage[start : end - 1], passage[start + 1 : end]
        assert all(
            reference_alignment_score(item, span) < score for span in narrower_spans
        )


def test_finds_edited_items_at_any_offset_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(40)]
    edits = [
        lambda pos, word: word,
        lambda pos, word: f"{word.upper()},\n",
        lambda pos, word: "changed" if pos % 5 == 4 else word,
        lambda pos, word: "" if pos % 6 == 5 else word,
        lambda pos, word: f"{word} added" if pos % 4 == 3 else word,
    ]
    contaminated_texts = {}
    for i in range(200):
        edited_item = " ".join(
            edits[i // 40](pos, word) for pos, word in enumerate(items[i % 40].split())
        )
        contaminated_texts[1000 + i] = (
            f"{generate_text(rng, 3 * i)} {edited_item} {generate_text(rng, i % 3 * 90)}"
        )
    clean_rows = [
        (2000 + i, f"{generate_text(rng, 300)} {' '.join(item.split()[:5])} end")
        for i, item in enumerate(items)
    ]
    docs = make_documents_df(
        spark, [*contaminated_texts.items(), *clean_rows, *make_edge_case_rows()]
    )

    leaks = decontamination.find_leaks(
        docs, make_items_df(spark, [*items, None, "", "said twice over"])
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (doc_id, doc_id % 40) for doc_id in contaminated_texts
    ]
    for leak in leaks[::9]:
        item_words = tokenize_words(items[leak.item_id])
        text = contaminated_texts[leak.doc_id]
        assert leak.aligned_words == reference_alignment_score(
            item_words, tokenize_words(text)
        )
        assert leak.aligned_words == reference_alignment_score(
            item_words, tokenize_words(text[leak.start : leak.end])
        )
        assert leak.similarity == pytest.approx(leak.aligned_words / len(item_words))


def test_handles_frequent_leaks_long_items_templates_and_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    template = "which of the following is true"
    hot_item = generate_text(rng, 20)
    long_item = generate_text(rng, 700)
    items = [
        hot_item,
        hot_item,
        long_item,
        *(f"{template} {generate_text(rng, 20)}" for _ in range(30)),
    ]
    rows = [(doc_id, f"{hot_item} {generate_text(rng, 5)}") for doc_id in range(60)] + [
        (None, hot_item),
        (70, hot_item),
        (70, hot_item),
    ]
    rows += [
        (70, "clean"),
        (None, None),
        (80, " ".join(long_item.split()[500:530])),
        (90, f"{template} or not"),
    ]
    flagged_df = decontamination.flag_contaminated(
        make_documents_df(spark, rows), make_items_df(spark, items)
    )
    expected = [(doc_id, True, 0) for doc_id in (*range(60), None, 70, 70)] + [
        (80, True, 2)
    ]
    expected += [(doc_id, False, None) for doc_id in (70, None, 90)]
    assert collect_row_counts(
        flagged_df, "doc_id", "contaminated", "item_id"
    ) == Counter(expected)


@pytest.mark.parametrize("sharing", [17, 1000])
def test_shared_passage_matches_every_item_containing_it(spark, sharing):
    rng = random.Random(4)
    passage = generate_text(rng, 40)
    suffixes = [generate_text(rng, 10) for _ in range(sharing)]
    items = [f"{passage} {suffix}" for suffix in suffixes]
    edited_passage = " ".join(
        "changed" if pos % 5 == 4 else word for pos, word in enumerate(passage.split())
    )
    contaminated_texts = [
        passage,
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 10)}",
        edited_passage,
        items[3],
    ]
    # Every suffix word occurs in some document, so each item has its own seeds.
    clean_texts = [
        " ".join(passage.split()[:6]),
        *(" ".join(reversed(suffix.split())) for suffix in suffixes),
    ]
    docs = make_documents_df(spark, enumerate(contaminated_texts + clean_texts))

    leaks = sorted(
        decontamination.find_leaks(docs, make_items_df(spark, items)).collect()
    )
    assert [leak[:2] for leak in leaks] == [
        (doc_id, item_id)
        for doc_id in range(len(contaminated_texts))
        for item_id in range(sharing)
    ]
    for leak in (leak for leak in leaks if leak.item_id < 17):
        assert leak.aligned_words == reference_alignment_score(
            tokenize_words(items[leak.item_id]),
            tokenize_words(contaminated_texts[leak.doc_id]),
        )


def test_finds_common_word_suffix_when_items_share_a_rare_passage(spark):
    rng = random.Random(5)
    common_words = [f"common{i}" for i in range(60)]
    passage = " ".join(f"rare{i}" for i in range(40))
    suffixes = [" ".join(rng.sample(common_words, 20)) for _ in range(17)]
    docs = make_documents_df(
        spark, enumerate([passage, suffixes[5], " ".join(common_words * 20)])
    )
    leaks = decontamination.find_leaks(
        docs, make_items_df(spark, [f"{passage} {suffix}" for suffix in suffixes])
    )
    assert collect_row_counts(leaks, "doc_id", "item_id") == Counter(
        [(1, 5), *((0, item_id) for item_id in range(17))]
    )


def test_empty_benchmark_drops_nothing_and_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows(10))
    clean_df = decontamination.drop_contaminated(docs, make_items_df(spark, []))
    assert (
        collect_row_counts(clean_df, "doc_id", "text")
        == Counter(make_edge_case_rows(10))
        and clean_df.dtypes == docs.dtypes
    )
    benchmark_df = make_items_df(spark, [generate_text(random.Random(3), 20)])
    assert (
        decontamination.flag_contaminated(
            make_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark):
    docs = pd.read_parquet(f"{get_test_data_dir()}/documents.parquet")
    items = [
        " ".join(tokenize_words(text))
        for text in pd.read_parquet(f"{get_test_data_dir()}/benchmark.parquet")["text"]
    ]
    contains_item = [
        any(map(" ".join(tokenize_words(text)).count, items)) for text in docs["text"]
    ]
    actual = collect_row_counts(
        queries.flag_benchmark_leaks(spark, get_test_data_dir()),
        "doc_id",
        "contaminated",
    )
    assert any(contains_item) and actual == Counter(zip(docs["doc_id"], contains_item))
