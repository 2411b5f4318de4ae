"""Minimal perfect hashing of 32-byte digests using multi-level bit arrays (Limasset et al. 2017).

Each digest is placed in the first level where it has no collision, and its slot is the rank of its bit (the number
of set bits before it). The hash function uses about 3.3 bits per digest. Unknown digests map to an arbitrary slot or
to none, so callers must verify the digest stored in the slot.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyweir.llm.words import mix64

NO_SLOT = -1

_BITS_PER_UNPLACED_DIGEST = 2
_MAX_LEVELS = 200


class PerfectHash(NamedTuple):
    """The size of each level in bits, and the bit arrays of all levels packed into bytes."""

    level_sizes: list[int]
    bits: bytes


def _bit_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash each digest (a row of four 64-bit words) to a bit position in a level, using all of its bits."""
    state = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        state = mix64(state) ^ word
    return (mix64(state) % np.uint64(size)).astype(np.intp)


def build_perfect_hash(digests: np.ndarray) -> PerfectHash:
    """Build a hash function that maps distinct digests one-to-one onto the slots 0 to ``len(digests) - 1``."""
    levels = []
    while len(digests):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("the digests are not distinct")
        size = -(-len(digests) * _BITS_PER_UNPLACED_DIGEST // 8) * 8
        positions = _bit_positions(digests, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        digests = digests[~levels[-1][positions]]
    return PerfectHash(
        [len(level) for level in levels],
        b"".join(np.packbits(level).tobytes() for level in levels),
    )


def lookup_slots(perfect_hash: PerfectHash, digests: np.ndarray) -> np.ndarray:
    """Return the slot of each digest, or ``NO_SLOT`` if its bit is unset in every level."""
    bits = np.unpackbits(np.frombuffer(perfect_hash.bits, np.uint8)).astype(bool)
    ranks = np.cumsum(bits) - 1
    slots = np.full(len(digests), NO_SLOT)
    pending = np.arange(len(digests))
    level_start = 0
    for level, size in enumerate(perfect_hash.level_sizes):
        positions = level_start + _bit_positions(digests[pending], level, size)
        found = bits[positions]
        slots[pending[found]] = ranks[positions[found]]
        pending = pending[~found]
        level_start = level_start + size
    return slots
