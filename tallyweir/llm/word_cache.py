"""Per-task cache of word encodings, for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.batches import flatten, to_list_array, counts_to_offsets

CACHE_BYTES = 32 << 20

_ENCODE_BATCH_SIZE = 512


def pre_tokenize(texts: list[bytes], can_split: np.ndarray) -> pa.ListArray:
    """Split UTF-8 texts between adjacent bytes where ``can_split[first, second]`` is true, never inside a character."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_starts = counts_to_offsets(list(map(len, texts)))
    split_lookup = (can_split & (np.arange(256) >> 6 != 0b10)).ravel()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_lookup[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return to_list_array(words, np.searchsorted(boundaries, text_starts))


class WordCache:
    """Cache token IDs by word until capacity is reached. Frequent words appear early, so no eviction is needed.

    Cache misses are passed to ``encode_words`` in sorted order, in batches of up to ``_ENCODE_BATCH_SIZE``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, word_lists: pa.Array) -> pa.ListArray:
        """Encode each list of words as a flat list of token IDs."""
        words, word_offsets = flatten(word_lists)
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        distinct = dict_encoded.dictionary

        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        missing = np.flatnonzero(cache_indices < 0)
        missing = missing[pc.sort_indices(distinct.take(missing))]
        cache_indices[missing] = len(self._words) + np.arange(len(missing))

        new_words = distinct.take(missing)
        batches = (
            new_words.slice(start, _ENCODE_BATCH_SIZE)
            for start in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        )
        new_ids = [
            self._encode_words(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        all_ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + self._ids.nbytes < self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids

        ids, id_offsets = flatten(
            all_ids.take(cache_indices).take(dict_encoded.indices)
        )
        return to_list_array(ids, id_offsets[word_offsets])
