"""Dictionary-encode texts by pre-token, so that each distinct pre-token is tokenized only once.

Byte-level BPE first splits a text into pre-tokens: runs of letters, digits, other symbols, or whitespace. A pre-token
never extends from a visible character into the following whitespace, or from a letter into a punctuation mark. Texts
are split into chunks at these boundaries in a vectorized pass over their bytes. Most chunks are a plain word, which
is a single pre-token; the remaining chunks are deduplicated and passed to the tokenizer's own splitter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm.arrays import (
    binary_array,
    flatten_binary_array,
    list_array,
    take_rows,
)
from docktide.llm.frames import slice_batches
from docktide.llm.words import BYTES, IS_SPACE

# Each task processes its texts in windows of about this size to bound memory usage.
WINDOW_BYTES = 32 << 20
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
CUT_MARKS = ".,;:!?"
# Split between two bytes when the first byte's ENDS_CHUNK mask and the second byte's STARTS_CHUNK mask share a bit.
ENDS_CHUNK = np.array(
    [(byte > ord(" ")) | 2 * bytes([byte]).isalpha() for byte in range(256)], np.uint8
)
STARTS_CHUNK = (IS_SPACE | 2 * np.isin(BYTES, list(CUT_MARKS.encode()))).astype(
    np.uint8
)
# The last two UTF-8 bytes of every non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

Splitter = Callable[[str], list[str]]


@dataclass(frozen=True)
class PreTokenWindow:
    """A window of record batches, with the ``distinct`` pre-tokens of their texts as bytes.

    ``texts`` yields each batch with its pre-tokens in text order, as indices into ``distinct``, and their row offsets.
    """

    distinct: pa.Array
    texts: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def pre_tokenize(
    batches: Iterator[pa.RecordBatch], split: Splitter, window_share: float = 1
) -> Iterator[PreTokenWindow]:
    """Pre-tokenize the ``text`` column of a task's batches, in windows of about ``window_share * WINDOW_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text"):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= window_share * WINDOW_BYTES:
            yield _build_window(buffer, split)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_window(buffer, split)


def _build_window(batches: list[pa.RecordBatch], split: Splitter) -> PreTokenWindow:
    # Dictionary-encode chunks per batch first, so the hash table is small enough to stay in the CPU cache.
    batch_chunks = [_chunk_texts(batch["text"]) for batch in batches]
    chunks = pa.concat_arrays(
        [encoded.dictionary for encoded, _ in batch_chunks]
    ).dictionary_encode()
    pre_tokens = _split_chunks(chunks.dictionary.cast(pa.string()), split)
    encoded_pre_tokens = pre_tokens.flatten().dictionary_encode()
    codes, code_offsets, chunk_ids = map(
        np.asarray, (encoded_pre_tokens.indices, pre_tokens.offsets, chunks.indices)
    )

    def iter_texts() -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        start = 0
        for batch, (encoded, offsets) in zip(batches, batch_chunks):
            yield batch, *take_rows(
                codes,
                code_offsets,
                chunk_ids[start:][encoded.indices.to_numpy()],
                offsets,
            )
            start += len(encoded.dictionary)

    # Arrow would otherwise retain its hash table memory while the tokenizer allocates its own.
    pa.default_memory_pool().release_unused()
    return PreTokenWindow(encoded_pre_tokens.dictionary.cast(pa.binary()), iter_texts())


def _chunk_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, text_offsets = flatten_binary_array(texts)
    splits = (
        np.flatnonzero(ENDS_CHUNK.take(data[:-1]) & STARTS_CHUNK.take(data[1:]) != 0)
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = ~np.isin(
        data[splits - 2].astype(np.int32) << 8 | data[splits - 1], WIDE_SPACE_ENDINGS
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _split_chunks(chunks: pa.Array, split: Splitter) -> pa.ListArray:
    non_word_ids = pc.indices_nonzero(
        pc.invert(pc.match_substring_regex(chunks, PLAIN_WORD))
    ).to_numpy()
    pre_tokens = pa.array(
        map(split, chunks.take(non_word_ids).to_numpy(zero_copy_only=False)),
        pa.list_(pa.string()),
    )
    order = np.arange(len(chunks))
    order[non_word_ids] = len(chunks) + np.arange(len(non_word_ids))
    return pa.concat_arrays(
        [list_array(chunks, np.arange(len(chunks) + 1)), pre_tokens]
    ).take(order)
