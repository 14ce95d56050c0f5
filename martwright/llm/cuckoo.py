"""A cuckoo filter over 64-bit hashes (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014).

Each hash is stored as a 16-bit fingerprint in one of two buckets. There are no false negatives, and the false positive
rate is about 1 in 8,000. Unlike a Bloom filter it supports deletion, but only of hashes that were actually inserted.
"""

import random

import numpy as np

SLOTS_PER_BUCKET = 4
BUCKET_BYTES = 2 * SLOTS_PER_BUCKET

_MAX_EVICTIONS = 500
_EMPTY = 0


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost a fingerprint and must be rebuilt with more capacity."""


class CuckooFilter:
    """A filter backed by `table`, whose bucket count must be a power of two. An all-zero table is an empty filter."""

    def __init__(self, table: bytes):
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(hashes)
        candidates = np.hstack(
            [
                self._buckets[buckets],
                self._buckets[self._other_bucket(buckets, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        self._buckets = self._buckets.copy()
        rng = random.Random(0)
        for fingerprint, bucket in np.column_stack(self._locate(hashes)).tolist():
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, fingerprint, _EMPTY, fingerprint):
                    break
                slot = rng.randrange(SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        self._buckets = self._buckets.copy()
        for fingerprint, bucket in np.column_stack(self._locate(hashes)).tolist():
            if not self._replace(bucket, fingerprint, fingerprint, _EMPTY):
                raise KeyError("Only a hash that was inserted can be deleted.")

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 32) % 0xFFFF + 1, hashes & (len(self._buckets) - 1)

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 7)) & (len(self._buckets) - 1)

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one occurrence of `old` with `new` in either bucket of `fingerprint`. Return whether it was found."""
        for candidate_bucket in (bucket, self._other_bucket(bucket, fingerprint)):
            slots = self._buckets[candidate_bucket].tolist()
            if old in slots:
                self._buckets[candidate_bucket, slots.index(old)] = new
                return True
        return False
