"""Vectorized word tokenization and hashing over the byte buffer of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    flatten_binary_array,
    value_counts_per_row,
    hash_spans,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)

BYTES = np.arange(256)
IS_SPACE = np.isin(BYTES, list(string.whitespace.encode()))
IS_LETTER = np.isin(BYTES, list((string.ascii_letters + string.digits).encode())) | (
    BYTES >= 0x80
)
# The first two UTF-8 bytes of the Unicode blocks "General Punctuation" and "CJK Symbols and Punctuation".
WIDE_PUNCTUATION = (0xE280, 0xE281, 0xE380)
# The first UTF-8 byte of Latin-1 punctuation, such as the no-break space and guillemets.
LATIN_PUNCTUATION = 0xC2


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``, in order. The spans for text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def runs(data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray) -> WordSpans:
    """Return the maximal runs of bytes selected by ``mask``, without crossing text boundaries."""
    prev_mask = np.concatenate([[False], mask])
    next_mask = np.concatenate([mask, [False]])
    is_boundary = prev_mask != next_mask
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_mask)
    ends = np.flatnonzero(is_boundary & prev_mask)
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and non-ASCII characters outside the common punctuation blocks."""
    mask = IS_LETTER.take(data)
    lead_indices = np.flatnonzero(data >= LATIN_PUNCTUATION)
    wide_indices = lead_indices[
        np.isin(
            data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1],
            WIDE_PUNCTUATION,
        )
    ]
    mask[wide_indices[:, None] + np.arange(3)] = False
    mask[
        lead_indices[data[lead_indices] == LATIN_PUNCTUATION][:, None] + np.arange(2)
    ] = False
    return mask


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = flatten_binary_array(pc.ascii_lower(texts))
    return runs(data, offsets, ~IS_SPACE.take(data))


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens, ignoring differences in case, spacing and punctuation."""
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    return runs(data, offsets, word_byte_mask(data))


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words, with per-text offsets.

    A text with fewer words produces one shingle, and an empty text produces none.
    """
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    # Zero-pad each text so that its shingles do not cross into the next text.
    padded_starts = offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = word_hashes
    hashes = np.full(len(padded) - width, GOLDEN)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    return hashes[concat_ranges(padded_starts, shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def count_known_terms(
    vocabulary: pa.Array, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices in ``vocabulary`` of each text's distinct known terms, their counts, and per-text offsets."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    return value_counts_per_row(
        term_ids[matched],
        offsets_to_row_indices(np.searchsorted(matched, offsets)),
        len(offsets) - 1,
    )
