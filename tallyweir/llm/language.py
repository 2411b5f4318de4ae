"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Each text is split into consecutive windows, which bounds memory and allows batching thousands of windows. The network
classifies every byte of every window, and a document's probabilities are the mean over all its bytes. Only training
uses a sample, of at most ``max_windows`` windows; prediction is a single pass over full texts with no shuffle.

Null texts and texts with no letters are labelled ``und`` with score 0, as is every text if the training set was empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    map_column,
    counts_to_offsets,
    counts_to_indices,
    to_struct_array,
)
from tallyweir.llm.gru import (
    PAD,
    GruNetwork,
    gradients,
    init_network,
    position_probabilities,
)
from tallyweir.llm.rows import pack_columns, unpack_columns, sanitize_text
from tallyweir.llm.training import balanced_sample, minimise_with_adam

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_INFERENCE_BATCH_SIZE = 2048
_TRAIN_BATCH_SIZE = 48
_TRUNCATED_FRACTION = 0.25
_LEARNING_RATE = 0.04


class LanguageModel(NamedTuple):
    """The language labels seen in training and a network with one output class per language."""

    languages: list[str]
    network: GruNetwork


def _split_windows(encoded_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows, one per row, and return them with the index of each window's source text."""
    lengths = np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
    text_indices, window_indices = counts_to_indices(-(-lengths // WINDOW_BYTES))
    valid_mask = (
        np.arange(WINDOW_BYTES)
        < (lengths[text_indices] - window_indices * WINDOW_BYTES)[:, None]
    )
    windows = np.full(valid_mask.shape, PAD, np.int16)
    windows[valid_mask] = np.frombuffer(b"".join(encoded_texts), np.uint8)
    return windows, text_indices


def fit(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    max_windows: int = 16_384,
    hidden_size: int = 8,
    steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train on rows with a non-null label using backpropagation through time, with ``hidden_size`` units per direction.

    Windows are sampled from the full texts, with an equal quota per language. Duplicate texts count once. Some
    windows are truncated during training so that the network also learns to classify short texts.
    """
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    window_starts = F.sequence(F.lit(1), F.octet_length("text"), F.lit(WINDOW_BYTES))
    binary_df = labelled_df.filter(F.col("text").rlike(_LETTER)).select(
        "label", F.col("text").cast("binary").alias("text")
    )
    window_array = F.transform(
        window_starts, lambda start: F.substring("text", start, WINDOW_BYTES)
    )
    sample = balanced_sample(
        binary_df.select("label", F.explode(window_array).alias("window")),
        ["window"],
        max_windows,
        seed,
    )
    table = sample.rows.toArrow().sort_by(
        [("label", "ascending"), ("window", "ascending")]
    )

    languages, class_offsets, class_counts = np.unique(
        table["label"].to_pylist(), return_index=True, return_counts=True
    )
    windows, _ = _split_windows(table["window"].to_pylist())
    rng = np.random.default_rng(seed)
    network = init_network(len(languages), hidden_size, rng)

    def compute_batch_gradients() -> GruNetwork:
        classes = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
        symbols = windows[
            class_offsets[classes] + rng.integers(class_counts[classes])
        ].T.copy()
        lengths = rng.integers(1, WINDOW_BYTES / _TRUNCATED_FRACTION, size=len(classes))
        symbols[np.arange(WINDOW_BYTES)[:, None] >= lengths] = PAD
        return gradients(network, symbols, classes)

    minimise_with_adam(
        network,
        compute_batch_gradients,
        steps if len(languages) > 1 else 0,
        _LEARNING_RATE,
    )
    return LanguageModel(languages.tolist(), network)


def _predict_windows(
    model: LanguageModel, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        yield batch_slice, position_probabilities(
            model.network, windows[batch_slice].T.astype(np.intp, order="C")
        )


def _encode_classifiable_texts(model: LanguageModel, texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes if it cannot be classified."""
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, _LETTER), bool(model.languages)
    )
    return pc.if_else(is_classifiable, texts, "").cast(pa.binary()).to_pylist()


def identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Return the most likely language of each text and its mean-pooled probability."""
    windows, text_indices = _split_windows(_encode_classifiable_texts(model, texts))
    sums = np.zeros((len(texts), len(model.languages) + 1))
    for batch_slice, probabilities in _predict_windows(model, windows):
        np.add.at(sums[:, 1:], text_indices[batch_slice], probabilities.sum(axis=0).T)
    scores = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
    return to_struct_array(
        lang=pa.array([UNDETERMINED, *model.languages]).take(sums.argmax(axis=1)),
        score=scores.round(6),
    )


def _predict_spans(model: LanguageModel, texts: pa.Array) -> pa.Array:
    encoded_texts = _encode_classifiable_texts(model, texts)
    windows, _ = _split_windows(encoded_texts)
    byte_labels = np.zeros_like(windows)
    for batch_slice, probabilities in _predict_windows(model, windows):
        byte_labels[batch_slice] = probabilities.argmax(axis=1).T
    byte_labels = byte_labels[windows != PAD]
    symbols = windows[windows != PAD]
    spans = []
    for text_start, text_end in pairwise(
        counts_to_offsets(list(map(len, encoded_texts)))
    ):
        is_char_start = symbols[text_start:text_end] >> 6 != 0b10
        labels = byte_labels[text_start:text_end][is_char_start]
        boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)).tolist()
        spans.append(
            [
                (start, stop, model.languages[labels[start]])
                for start, stop in pairwise(boundaries)
            ]
        )
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
        ),
    )


def _language_prediction(model: LanguageModel, text_col: str) -> Column:
    return map_column(
        sanitize_text(text_col),
        lambda: partial(identify_batch, model),
        "struct<lang: string, score: double>",
    )


def predict_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability as ``score``. Ties are broken alphabetically."""
    return unpack_columns(
        pack_columns(docs, verdict=_language_prediction(model, text_col)),
        {"lang_pred": "verdict.lang", "score": "verdict.score"},
    )


def add_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: the ``[start, end)`` ranges of code points with the same predicted language; empty for ``und``."""
    return_type = "array<struct<start: int, end: int, lang: string>>"
    spans = map_column(
        sanitize_text(text_col), lambda: partial(_predict_spans, model), return_type
    )
    return unpack_columns(pack_columns(docs, spans=spans), {"spans": "spans"})


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose most likely known language has a probability of at least ``min_score``.

    The default is between 1/3 and 1/2, so an even mix of two languages is kept and an even mix of three is dropped.
    """
    meets_threshold = (F.col("verdict.lang") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return unpack_columns(
        pack_columns(docs, verdict=_language_prediction(model, text_col)).filter(
            meets_threshold
        )
    )
