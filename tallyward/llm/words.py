"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# Number of spans hashed per block, sized to keep the working set in the CPU cache.
_BLOCK = 1 << 14


class WordSpans:
    """Byte spans of words delimited by ASCII whitespace. Text `i` has word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        # Pad with trailing spaces so an 8-byte read is safe at any offset in a text.
        self._data = b" ".join([b"", *texts, b" " * 8])
        self._eight_bytes = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        is_space = is_white_space(np.frombuffer(self._data, np.uint8))
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def first_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
        return self._eight_bytes[self.starts] & masks.take(
            self.ends - self.starts, mode="clip"
        )

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each `[start, end)` byte span."""
        hashes = np.empty(len(starts), np.uint64)
        for block in (
            slice(offset, offset + _BLOCK) for offset in range(0, len(starts), _BLOCK)
        ):
            hashes[block] = _xxh64_below_64_bytes(
                self._eight_bytes, starts[block], ends[block], seed
            )
        for i in np.flatnonzero(ends - starts >= 64).tolist():
            hashes[i] = xxhash.xxh64_intdigest(self._data[starts[i] : ends[i]], seed)
        return hashes


def is_white_space(values: np.ndarray) -> np.ndarray:
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


def _xxh64_below_64_bytes(
    u64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    lengths = ends - starts
    state = np.full(len(starts), (seed + _PRIME_5) % 2**64, np.uint64)

    rows = np.flatnonzero(lengths >= 32)
    seed_offsets = enumerate((_PRIME_1 + _PRIME_2, _PRIME_2, 0, -_PRIME_1))
    lanes = [
        _xxh64_round(u64_view[starts[rows] + 8 * lane], (seed + offset) % 2**64)
        for lane, offset in seed_offsets
    ]
    merged = sum(_rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
    for lane in lanes:
        merged = (merged ^ _xxh64_round(lane)) * _PRIME_1 + _PRIME_4
    state[rows] = merged
    state += lengths.view(np.uint64)

    tail_lengths = lengths & 31
    tail_starts = ends - tail_lengths
    for offset in (0, 8, 16):
        rows = np.flatnonzero(tail_lengths >= offset + 8)
        state[rows] = (
            _rotate_left(
                state[rows] ^ _xxh64_round(u64_view[tail_starts[rows] + offset]), 27
            )
            * _PRIME_1
            + _PRIME_4
        )
    rows = np.flatnonzero((tail_lengths & 4) > 0)
    u32_values = u64_view[ends[rows] - (tail_lengths[rows] & 7)] & 0xFFFFFFFF
    state[rows] = (
        _rotate_left(state[rows] ^ u32_values * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    )
    for remaining in (3, 2, 1):
        rows = np.flatnonzero((tail_lengths & 3) >= remaining)
        state[rows] = (
            _rotate_left(
                state[rows] ^ (u64_view[ends[rows] - remaining] & 0xFF) * _PRIME_5, 11
            )
            * _PRIME_1
        )

    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _xxh64_round(values: np.ndarray, acc: int = 0) -> np.ndarray:
    return _rotate_left(values * _PRIME_2 + acc, 31) * _PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
