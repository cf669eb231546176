"""Cuckoo filters (Fan et al., 2014) for 128-bit digests, one filter per shard.

A filter has a power-of-two number of buckets with four 16-bit tags each. It has no false negatives and a
false positive rate of about 1 in 8,000. Unlike a Bloom filter, it supports deletion.
"""

from collections.abc import Iterable
from typing import Self

import numpy as np

# The digest fields that determine a key's shard, primary bucket and tag.
KEY = np.dtype(
    {
        "names": ["shard", "bucket", "tag"],
        "formats": [">u4", ">u4", ">u2"],
        "itemsize": 16,
    }
)

_TAG = np.dtype("<u2")
_SLOTS = 4
_MAX_EVICTIONS = 500


class CuckooFilter:
    """A cuckoo filter whose operations are vectorized over arrays of keys."""

    def __init__(self, table: bytes):
        self._buckets = np.frombuffer(table, _TAG).reshape(-1, _SLOTS).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> Self:
        """Build a filter containing `keys`, with spare capacity for later inserts."""
        num_buckets = 1 << (len(keys) * 5 // 4 // _SLOTS).bit_length()
        while not (
            cuckoo_filter := cls(bytes(num_buckets * _SLOTS * _TAG.itemsize))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        rng = np.random.default_rng(0)
        tags, bucket_ids, _ = _compute_tags_and_buckets(keys, len(self._buckets))
        for attempt in range(_MAX_EVICTIONS):
            pending = ~self._exchange(bucket_ids, np.zeros_like(tags), tags)
            tags = tags[pending]
            bucket_ids = bucket_ids[pending]
            if not len(tags):
                return True
            if attempt:
                swap_indices = np.unique(bucket_ids, return_index=True)[1]
                victim_slots = bucket_ids[swap_indices], rng.integers(
                    _SLOTS, size=len(swap_indices)
                )
                tags[swap_indices], self._buckets[victim_slots] = (
                    self._buckets[victim_slots],
                    tags[swap_indices],
                )
            bucket_ids = _alternate_bucket(bucket_ids, tags, len(self._buckets))
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys. Deleting a key that was never inserted may remove another key's tag."""
        tags, primary, alternate = _compute_tags_and_buckets(keys, len(self._buckets))
        not_found = ~self._exchange(primary, tags, np.zeros_like(tags))
        self._exchange(alternate[not_found], tags[not_found], np.zeros_like(tags))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        tags, primary, alternate = _compute_tags_and_buckets(keys, len(self._buckets))
        return (
            np.hstack([self._buckets[primary], self._buckets[alternate]])
            == tags[:, None]
        ).any(axis=1)

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def _exchange(
        self, bucket_ids: np.ndarray, old_tags: np.ndarray, new_tags: np.ndarray
    ) -> np.ndarray:
        """Replace one occurrence of the old tag with the new tag in each given bucket, and return a success mask."""
        replaced = np.zeros(len(bucket_ids), bool)
        for slot in range(_SLOTS):
            matches = np.flatnonzero(
                ~replaced & (self._buckets[bucket_ids, slot] == old_tags)
            )
            matches = matches[np.unique(bucket_ids[matches], return_index=True)[1]]
            self._buckets[bucket_ids[matches], slot], replaced[matches] = (
                new_tags[matches],
                True,
            )
        return replaced


def digests_to_keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), KEY)


def _compute_tags_and_buckets(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's tag, primary bucket and alternate bucket. Tags are nonzero because 0 marks an empty slot."""
    tags = np.maximum(keys["tag"].astype(np.int64), 1)
    primary = keys["bucket"].astype(np.int64) % num_buckets
    return tags, primary, _alternate_bucket(primary, tags, num_buckets)


def _alternate_bucket(bucket, tag, num_buckets):
    return (bucket ^ (tag * 0x9E3779B1 >> 12)) % num_buckets
