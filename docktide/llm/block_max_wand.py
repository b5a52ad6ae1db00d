"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011), vectorized across queries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docktide.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
)

BLOCK_POSTINGS = 4
# Impacts are integers, so upper bounds and scores stay consistent regardless of summation order.
IMPACT_DTYPE = np.int32
END_OF_POSTINGS = np.iinfo(np.int32).max
LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class BlockMaxIndex:
    """Concatenated posting lists, each sorted by entry id and terminated by a sentinel posting.

    For each posting, stores the key ``list_id << 32 | entry_id``, the cursor ``entry_id << 32 | position``, the impact,
    the maximum impact in the rest of its list, and its block index. For each block, stores the last key and the maximum
    impact. A trailing empty list pads the cursors of short queries.
    """

    terms: pa.Array
    list_starts: np.ndarray
    keys: np.ndarray
    cursors: np.ndarray
    impacts: np.ndarray
    rest_max: np.ndarray
    blocks: np.ndarray
    block_ends: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build the index from postings in any order. An impact is a term's contribution to an entry's score."""
        unique_terms, list_ids = np.unique(terms, return_inverse=True)
        list_prefixes = np.arange(len(unique_terms) + 1) << 32
        keys = np.concatenate(
            [list_ids << 32 | entry_ids, list_prefixes | END_OF_POSTINGS]
        )
        order = np.argsort(keys)
        keys = keys[order]
        impacts = np.concatenate([impacts, np.zeros_like(list_prefixes)]).astype(
            IMPACT_DTYPE
        )[order]
        offsets = np.append(np.searchsorted(keys, list_prefixes), len(keys))
        # Subtracting the list prefix ranks each impact above all those in later lists, so a single reverse cumulative
        # maximum computes the suffix maxima of every list.
        rest_max = (
            np.maximum.accumulate((impacts - (keys & ~LOW_32_MASK))[::-1])[::-1]
            & LOW_32_MASK
        )
        is_block_start = (concat_ranges(0, np.diff(offsets)) % BLOCK_POSTINGS == 0) | (
            keys & LOW_32_MASK == END_OF_POSTINGS
        )
        block_offsets = np.append(np.flatnonzero(is_block_start), len(keys))
        return cls(
            terms=pa.array(unique_terms),
            list_starts=offsets[:-1],
            keys=keys,
            cursors=(keys & LOW_32_MASK) << 32 | np.arange(len(keys)),
            impacts=impacts,
            rest_max=rest_max.astype(IMPACT_DTYPE),
            blocks=np.cumsum(is_block_start) - 1,
            block_ends=keys[block_offsets[1:] - 1],
            block_max=reduce_rows(np.maximum, impacts, block_offsets),
        )

    def search(
        self, list_ids: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, entry ids and scores of all hits scoring at least ``threshold``, which must be positive.

        Each query is a row of distinct indices into ``terms``. Each iteration runs one WAND step for all active queries.
        """
        query_ids = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        cursors = np.full(
            (len(query_ids), lengths.max(initial=0) + 1), self.cursors[-1]
        )
        cursors[offsets_to_row_indices(offsets), concat_ranges(0, lengths)] = (
            self.cursors[self.list_starts[list_ids]]
        )
        hits = [np.empty((3, 0), np.int64)]
        while len(query_ids):
            cursors.sort(axis=1)
            reaches_threshold = (
                np.cumsum(
                    self.rest_max.take(cursors & LOW_32_MASK), axis=1, dtype=np.int64
                )
                >= threshold
            )
            is_active = reaches_threshold[:, -1]
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
            # No entry before the pivot can reach the threshold, even with the maximum impact of every list it is in.
            pivots = (
                cursors[
                    np.arange(len(query_ids)),
                    reaches_threshold.argmax(axis=1)[is_active],
                ]
                >> 32
            )
            scores = self._step(cursors, pivots, threshold)
            hits.append(np.stack([query_ids, pivots, scores])[:, scores >= threshold])
        return tuple(np.hstack(hits))

    def _step(
        self, cursors: np.ndarray, pivots: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Advance each query's leading cursors past its pivot. Return the pivot's score, or 0 if block-max pruned."""
        is_leading = cursors < (pivots[:, None] + 1) << 32
        n_leading = is_leading.argmin(axis=1)
        query_starts = lengths_to_offsets(n_leading)[:-1]
        positions = cursors[is_leading] & LOW_32_MASK
        list_prefixes = self.keys[positions] & ~LOW_32_MASK
        pivot_keys = list_prefixes | np.repeat(pivots, n_leading)

        blocks = _seek(self.block_ends, self.blocks[positions], pivot_keys)
        is_candidate = (
            np.add.reduceat(self.block_max[blocks], query_starts) >= threshold
        )
        # For a pruned pivot, the same upper bound holds until one of these blocks ends or the next cursor is reached.
        block_ends = np.minimum.reduceat(
            self.block_ends[blocks] & LOW_32_MASK, query_starts
        )
        skip_to = np.minimum(
            block_ends + 1, cursors[np.arange(len(pivots)), n_leading] >> 32
        )

        new_positions = _seek(
            self.keys,
            positions,
            list_prefixes
            | np.repeat(np.where(is_candidate, pivots, skip_to), n_leading),
        )
        on_pivot = self.keys[new_positions] == pivot_keys
        cursors[is_leading] = self.cursors[new_positions + on_pivot]
        return np.add.reduceat(self.impacts[new_positions] * on_pivot, query_starts)


def _seek(keys: np.ndarray, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Advance each position to the first key >= its target. Most are one step away and need no binary search."""
    positions = positions + (keys[positions] < targets)
    unresolved = np.flatnonzero(keys[positions] < targets)
    positions[unresolved] = np.searchsorted(keys, targets[unresolved])
    return positions
