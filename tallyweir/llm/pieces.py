"""SentencePiece encoding and decoding for BPE models, using dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text on its own yields the same two tokens. Each prefix of a text therefore has exactly one possible last
token: the piece that ends there and is compatible with the last token of the preceding prefix. One pass of an
Aho-Corasick automaton fills this table, and backtracking recovers the ids. Runtime is linear in the text length.

No token can span two bytes that are never adjacent in a piece, so texts are split into words at those boundaries.
Each task encodes a distinct word only once, and words with a common prefix share that part of the table.

The sentencepiece library is only used to load the model file. Null and empty texts encode to just the EOS id.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache, lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    Kernel,
    flatten,
    map_column,
    to_list_array,
    to_struct_array,
)
from tallyweir.llm.rows import pack_columns, unpack_columns, sanitize_text
from tallyweir.llm.word_cache import WordCache, pre_tokenize

SPACE_MARK = "▁"

_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1 << 19
_TRANSITION_CACHE_SIZE = 1 << 17
_MAX_SHARED_PREFIX = 24
_PROBE_TEXT = "  The ﬁrst  unbelievably\tlong-winded \U0001f9ec probe, 2024 "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class MergeHistory(NamedTuple):
    """The merges that build a piece: their scores, and the first and last parts before each merge and at the end."""

    scores: tuple[float, ...]
    first_parts: tuple[str, ...]
    last_parts: tuple[str, ...]


class PieceModel(NamedTuple):
    """The model data needed by tasks. Its size depends only on the vocabulary; space marks are stored as spaces."""

    scores: dict[str, float]
    growths: dict[int, MergeHistory]
    """Merge history by token id, for the pieces reachable through merges."""
    may_cut: np.ndarray
    byte_ids: list[int]
    surfaces: list[bytes]
    starts_word: np.ndarray
    end_id: int


def _build_merge_history(piece: str, scores: dict[str, float]) -> MergeHistory | None:
    parts, steps = list(piece), []
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_score = max(merge_scores)
        if best_score == -math.inf:
            return None
        steps.append((best_score, parts[0], parts[-1]))
        index = merge_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return MergeHistory(*zip(*steps, (-math.inf, piece, piece)))


def is_compatible_pair(model: PieceModel, left_id: int, right_id: int) -> bool:
    """Return whether two adjacent pieces can both be built without a merge across their boundary taking priority.

    The highest-scoring merge is applied first, and ties go to the leftmost.
    """
    left = model.growths[left_id]
    right = model.growths[right_id]
    left_step = right_step = 0
    while True:
        left_score = left.scores[left_step]
        right_score = right.scores[right_step]
        boundary_score = model.scores.get(
            left.last_parts[left_step] + right.first_parts[right_step], -math.inf
        )
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score < right_score:
            right_step += 1
        elif left_score > -math.inf:
            left_step += 1
        else:
            return True


def _common_prefix_lengths(words: list[str]) -> list[int]:
    """Return the length of each word's common prefix with the previous word, capped at ``_MAX_SHARED_PREFIX``."""
    prefixes = (
        np.array(words, f"U{_MAX_SHARED_PREFIX}")
        .view(np.uint32)
        .reshape(len(words), -1)
    )
    matches = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    return [0, *matches.cumprod(axis=1).sum(axis=1).tolist()]


class PieceEncoder:
    """Encodes words as token ids. Automaton transitions and pair compatibility are computed lazily and cached."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        piece_to_id = {
            history.last_parts[-1]: token for token, history in model.growths.items()
        }
        states = {
            piece[:length] for piece in piece_to_id for length in range(len(piece) + 1)
        }

        @lru_cache(_TRANSITION_CACHE_SIZE)
        def transition(text: str) -> tuple[str, list[tuple[int, int]]]:
            """Given a state plus one character, return the next state and (id, length) for each piece ending there."""
            suffixes = [
                text[start:] for start in range(len(text) + 1) if text[start:] in states
            ]
            return suffixes[0], [
                (piece_to_id[suffix], len(suffix))
                for suffix in suffixes
                if suffix in piece_to_id
            ]

        self._move = transition
        self._lengths = {token: len(piece) for piece, token in piece_to_id.items()}
        self._verdicts: dict[int, bool] = {}
        self._states, self._last = [""], [_NO_PIECE]

    def last_tokens(self, word: str, shared_length: int = 0) -> list[int]:
        """Return each prefix's last token, by length, reusing the previous word's entries up to ``shared_length``."""
        states = self._states
        last_ids = self._last
        transition = self._move
        pair_cache = self._verdicts
        del states[shared_length + 1 :], last_ids[shared_length + 1 :]
        state = states[-1]
        for character in word[shared_length:]:
            state, matches = transition(state + character)
            token = _NO_PIECE
            for token, length in matches:
                prev_token = last_ids[-length]
                compatible = pair_cache.get(pair_key := prev_token << 32 | token)
                if compatible is None:
                    compatible = pair_cache[pair_key] = (
                        prev_token == _NO_PIECE
                        or is_compatible_pair(self._model, prev_token, token)
                    )
                if compatible:
                    break
            states.append(state)
            last_ids.append(token)
        return last_ids

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, using byte fallback for out-of-vocabulary characters."""
        if len(self._verdicts) > _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        words = words[::-1]
        ids = []
        word_ends = [0]
        lengths = self._lengths
        for word, shared_length in zip(words, _common_prefix_lengths(words)):
            last_ids, end = self.last_tokens(word, shared_length), len(word)
            while end:
                if (token := last_ids[end]) == _NO_PIECE:
                    end -= 1
                    ids.extend(
                        self._model.byte_ids[byte]
                        for byte in reversed(word[end].encode())
                    )
                else:
                    end -= lengths[token]
                    ids.append(token)
            word_ends.append(len(ids))
        return to_list_array(
            np.array(ids[::-1], np.int32), len(ids) - np.array(word_ends[::-1])
        )


def _words(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Split texts into words, after prepending a space and treating space marks as spaces like SentencePiece does."""
    encoded_texts = [
        f" {text}".replace(SPACE_MARK, " ").encode() if text else b""
        for text in texts.to_pylist()
    ]
    return pre_tokenize(encoded_texts, model.may_cut)


def piece_encoder_factory(model: PieceModel) -> Callable[[], Kernel]:
    """Return a factory for per-task kernels that encode texts as lists of token ids, without the EOS id."""

    def create_kernel() -> Kernel:
        word_cache = WordCache(PieceEncoder(model).encode_words)
        return lambda texts: word_cache.encode(_words(model, texts))

    return create_kernel


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


def decode_batch(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to text. Control tokens produce no output but terminate the current byte sequence."""
    ids, offsets = flatten(id_lists)
    surfaces = pa.array(model.surfaces, pa.binary()).take(ids).fill_null(b"")
    has_output = pc.binary_length(surfaces).to_numpy() > 0
    boundaries = np.union1d(offsets, np.flatnonzero(~has_output))
    segments = [
        _decode_utf8(segment)
        for segment in pc.binary_join(
            to_list_array(surfaces, boundaries), b""
        ).to_pylist()
    ]
    texts = [
        "".join(segments[start:end])
        for start, end in pairwise(np.searchsorted(boundaries, offsets))
    ]
    for i, (start, end) in enumerate(pairwise(offsets)):
        if (
            texts[i]
            and model.starts_word[ids[start + has_output[start:end].argmax()].as_py()]
        ):
            texts[i] = texts[i][1:]
    return pa.array(texts, pa.string())


@cache
def load_model(model_file: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalisation. Raise ``ValueError`` for any other model type."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        piece.replace(SPACE_MARK, " ")
        for piece in processor.id_to_piece(list(range(len(processor))))
    ]
    bytes_by_id = {
        token: int(piece[1:-1], 16)
        for token, piece in enumerate(pieces)
        if processor.is_byte(token)
    }
    special_ids = {
        token
        for token in range(len(pieces))
        if processor.is_control(token) or processor.is_unknown(token)
    }
    normal_pieces = {
        token: piece
        for token, piece in enumerate(pieces)
        if token not in bytes_by_id and token not in special_ids
    }
    scores = {
        piece: processor.get_score(token) for token, piece in normal_pieces.items()
    }

    surfaces = {token: piece.encode() for token, piece in normal_pieces.items()}
    can_split = np.ones((256, 256), bool)
    can_split[
        tuple(
            zip(*{pair for surface in surfaces.values() for pair in pairwise(surface)})
        )
    ] = False
    surfaces |= {token: bytes([byte]) for token, byte in bytes_by_id.items()}
    surfaces |= {token: processor.decode([token]).encode() for token in special_ids}
    model = PieceModel(
        scores=scores,
        growths={
            token: history
            for token, piece in normal_pieces.items()
            if (history := _build_merge_history(piece, scores))
        },
        may_cut=can_split,
        byte_ids=sorted(bytes_by_id, key=bytes_by_id.get),
        surfaces=[surfaces[token] for token in range(len(pieces))],
        starts_word=np.array(
            [
                normal_pieces.get(token, "").startswith(" ")
                for token in range(len(pieces))
            ]
        ),
        end_id=processor.eos_id(),
    )
    is_supported = (
        len(bytes_by_id) == 256
        and all(scores.keys() >= set(piece) for piece in scores)
        and piece_encoder_factory(model)()(pa.array([_PROBE_TEXT]))[0].as_py()
        == processor.encode(_PROBE_TEXT)
    )
    if not is_supported:
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback and no normalisation"
        )
    return model


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of the full text followed by the EOS id. Does not shuffle."""
    packed_df = pack_columns(
        docs,
        ids=map_column(
            sanitize_text(text_col), piece_encoder_factory(model), "array<int>"
        ),
    )
    return unpack_columns(
        packed_df, {"ids": F.concat("ids", F.array(F.lit(model.end_id)))}
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``. Null lists and ids produce no text, invalid bytes become U+FFFD, and out-of-range ids raise."""
    packed_df = pack_columns(
        df, decoded=map_column(ids_col, lambda: partial(decode_batch, model), "string")
    )
    return unpack_columns(packed_df, {"decoded": "decoded"})


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one round trip between the JVM and Python instead of two."""

    def create_kernel() -> Kernel:
        encode_batch = piece_encoder_factory(model)()

        def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return to_struct_array(ids=ids, decoded=decode_batch(model, ids))

        return encode_and_decode_batch

    packed_df = pack_columns(
        docs,
        coded=map_column(
            sanitize_text(text_col),
            create_kernel,
            "struct<ids: array<int>, decoded: string>",
        ),
    )
    return unpack_columns(
        packed_df,
        {
            "ids": F.concat("coded.ids", F.array(F.lit(model.end_id))),
            "decoded": "coded.decoded",
        },
    )
