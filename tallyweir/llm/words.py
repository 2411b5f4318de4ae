"""Vectorized word splitting and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyweir.llm.batches import counts_to_offsets

SPACE, LETTER, SIGN, IDEOGRAPH = range(4)

_WORDS_PER_BATCH = 1 << 14
_POSITION_PERIOD = 1 << 8


class WordBatch(NamedTuple):
    """The words in a batch of texts. Positions are code point offsets into the newline-joined texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    text_starts: np.ndarray
    """The start offset of each text, followed by the total length."""
    points: np.ndarray
    kinds: np.ndarray
    letter_hashes: np.ndarray

    def text_of_words(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` and the hashes of their prefixes of that length."""
        indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[indices]
        return indices, mix64(
            _hash_spans(self.points, self.letter_hashes, starts, starts + length)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] not in "LMN":
        return SIGN
    return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER


def _hash_spans(
    code_points: np.ndarray,
    letter_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Hash each span using a position-weighted sum of its letter hashes."""
    weights = mix64(mix64(np.arange(_POSITION_PERIOD, dtype=np.uint64))) | np.uint64(1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        lengths = ends[batch] - starts[batch]
        offsets = counts_to_offsets(lengths)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        letters = letter_hashes.take(
            code_points.take(np.repeat(starts[batch], lengths) + positions)
        )
        hashes[batch] = mix64(
            np.add.reduceat(
                letters * weights.take(positions & (_POSITION_PERIOD - 1)), offsets[:-1]
            )
        )
    return hashes


def split_words(texts: pa.Array, verbatim: bool = False) -> WordBatch:
    """Split texts into case-folded alphanumeric runs, or single characters for unspaced scripts such as Chinese.

    With ``verbatim``, case is preserved and runs of punctuation also count as words.
    """
    strings = texts.to_pylist()
    text_starts = counts_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    )
    code_points = np.frombuffer(
        ("\n".join(strings) + "\n").encode("utf-32-le"), np.uint32
    )

    kind_lookup = np.zeros(max(int(code_points.max()), 127) + 1, np.uint8)
    casefolded = np.zeros(len(kind_lookup), np.uint64)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        kind_lookup[code_point] = _classify_character(chr(code_point))
        casefolded[code_point] = (
            code_point if verbatim else ord(chr(code_point).casefold()[0])
        )
    kinds = kind_lookup[code_points]
    letter_hashes = mix64(casefolded)

    boundaries = np.flatnonzero(
        np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)])
    )
    run_kinds = kinds[boundaries[:-1]]
    word_runs = np.flatnonzero((run_kinds != SPACE) & (verbatim | (run_kinds != SIGN)))
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    hashes = _hash_spans(code_points, letter_hashes, starts, ends)
    return WordBatch(
        hashes,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        text_starts,
        code_points,
        kinds,
        letter_hashes,
    )
