"""A cuckoo filter: set membership in about two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.text import mix

SLOTS = 4


class CuckooFilter:
    """Holds 16-bit fingerprints in buckets of four; each key has two possible buckets.

    Keys are hashed 64-bit integers, each added at most once. There are no
    false negatives. A filter that runs full answers yes to everything from
    then on, so it never hides a key.
    """

    def __init__(self, buckets: int, table: bytes | None = None):
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.mask = np.uint64(buckets - 1)
        self.full = table == b""
        self.table = np.frombuffer(table, dtype=np.uint16).reshape(-1, SLOTS) if table else np.zeros((buckets, SLOTS), dtype=np.uint16)

    def to_bytes(self) -> bytes:
        return b"" if self.full else self.table.tobytes()

    def _own_table(self) -> None:
        """A filter that is only read works on the bytes it was given; one that changes needs a copy."""
        if not self.table.flags.writeable:
            self.table = self.table.copy()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(fingerprints, np.uint16(1)), keys & self.mask

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ mix(fingerprints.astype(np.uint64))) & self.mask

    def add(self, keys: np.ndarray, max_rounds: int = 2_000) -> None:
        """Add keys, moving older fingerprints to their other bucket where there is no room."""
        fingerprints, buckets = self._places(keys)
        self._own_table()
        for turn in range(max_rounds):
            if self.full or not len(buckets):
                return
            _, now = np.unique(buckets, return_index=True)  # one key a bucket at a time
            later = np.ones(len(buckets), dtype=bool)
            later[now] = False
            placed, at = fingerprints[now], buckets[now]
            free = self.table[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            moved = self.table[at, slot]
            self.table[at, slot] = placed
            homeless = moved > 0
            fingerprints = np.concatenate([fingerprints[later], moved[homeless]])
            buckets = np.concatenate([buckets[later], self._other(moved[homeless], at[homeless])])
        self.full = self.full or len(buckets) > 0

    def discard(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        if self.full:
            return
        fingerprints, buckets = self._places(keys)
        self._own_table()
        for fingerprint, bucket, other in zip(fingerprints, buckets, self._other(fingerprints, buckets)):
            for at in (bucket, other):
                found = np.flatnonzero(self.table[at] == fingerprint)
                if len(found):
                    self.table[at, found[0]] = 0
                    break

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set."""
        if self.full:
            return np.ones(len(keys), dtype=bool)
        fingerprints, buckets = self._places(keys)
        wanted = fingerprints[:, None]
        return ((self.table[buckets] == wanted) | (self.table[self._other(fingerprints, buckets)] == wanted)).any(axis=1)
