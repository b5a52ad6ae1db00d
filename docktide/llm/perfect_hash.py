"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    flatten_binary_array,
    hash_spans,
    mix64,
)

KEYS_PER_BUCKET = 2
TRIALS_AT_ONCE = 64


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one mapping of n keys to slots 0 to n - 1. ``keys`` is stored in slot order to reject unknown strings.

    A key's hash selects a bucket. Each bucket stores the displacement that maps its keys to free slots. A single-key
    bucket stores the bitwise complement of its slot instead.
    """

    seed: int
    displacements: np.ndarray
    keys: pa.Array

    @classmethod
    def build(cls, keys: pa.Array) -> "PerfectHash":
        """Build the hash table. Raise ``ValueError`` if ``keys`` is empty or contains duplicates."""
        if not len(keys) or len(keys.unique()) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        seed = next(
            seed
            for seed in count()
            if len(np.unique(_hash_keys(keys, seed))) == len(keys)
        )
        hashes = _hash_keys(keys, seed)
        displacements = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int32)
        buckets = (hashes % len(displacements)).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(displacements))
        by_bucket = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)

        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            displacements[bucket], slots = _find_displacement(
                by_bucket[offsets[bucket] : offsets[bucket + 1]], occupied
            )
            occupied[slots] = True
        displacements[sizes == 1] = ~np.flatnonzero(~occupied)
        return cls(
            seed,
            displacements,
            keys.take(np.argsort(_lookup_slots(hashes, displacements, len(keys)))),
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's slot, or -1 if it is not a key. Each lookup takes one probe and one comparison."""
        slots = _lookup_slots(
            _hash_keys(strings, self.seed), self.displacements, len(self.keys)
        )
        return np.where(
            pc.equal(self.keys.take(slots), strings).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )


def _hash_keys(strings: pa.Array, seed: int) -> np.ndarray:
    data, offsets = flatten_binary_array(strings)
    return hash_spans(data, offsets[:-1], offsets[1:], seed)


def _displaced_slots(
    hashes: np.ndarray, displacements: np.ndarray, n_slots: int
) -> np.ndarray:
    return (mix64(hashes + displacements.astype(np.uint64) * GOLDEN) % n_slots).astype(
        np.int64
    )


def _lookup_slots(
    hashes: np.ndarray, displacements: np.ndarray, n_slots: int
) -> np.ndarray:
    key_displacements = displacements[hashes % len(displacements)]
    return np.where(
        key_displacements < 0,
        ~key_displacements,
        _displaced_slots(hashes, key_displacements, n_slots),
    )


def _find_displacement(
    hashes: np.ndarray, occupied: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the smallest displacement that maps a bucket's keys to distinct free slots, along with those slots."""
    candidates = np.arange(TRIALS_AT_ONCE)
    while True:
        slots = np.sort(_displaced_slots(hashes, candidates[:, None], len(occupied)))
        collision_free = ~(
            occupied[slots].any(axis=1) | (slots[:, 1:] == slots[:, :-1]).any(axis=1)
        )
        if collision_free.any():
            return candidates[collision_free.argmax()], slots[collision_free.argmax()]
        candidates += TRIALS_AT_ONCE
