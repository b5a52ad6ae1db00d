"""Byte-level BPE from a rank file: perfect-hash lookup for whole pre-tokens, with heap-based merging as the fallback."""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docktide.llm.arrays import (
    binary_array,
    flatten_binary_array,
    take_rows,
    flatten_list_array,
)
from docktide.llm.frames import map_batches, map_column
from docktide.llm.perfect_hash import PerfectHash
from docktide.llm.pre_tokens import pre_tokenize
from docktide.llm.vocabularies import TOKEN_ID_DTYPE, flatten_ids, ids_array, ids_type

# The pre-tokenization pattern used to build the rank files: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge order."""

    ranks: Mapping[bytes, int]
    whole_tokens: PerfectHash
    rank_of_slot: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary. Raises ``ValueError`` unless all 256 bytes are tokens and all ranks are unique."""
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs all 256 bytes, and a rank of its own for each token"
            )
        table = PerfectHash.build(pa.array(list(ranks), pa.binary()))
        return cls(
            ranks, table, np.array([ranks[token] for token in table.keys.to_pylist()])
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens into token ids and offsets. BPE merges run only when the perfect-hash lookup misses."""
        slots = self.whole_tokens.find(pre_tokens)
        matched_ranks = np.where(slots < 0, -1, self.rank_of_slot[slots])
        return flatten_ids(
            [rank] if rank >= 0 else merge_bytes(pre_token, self.ranks)
            for pre_token, rank in zip(
                pre_tokens.to_numpy(zero_copy_only=False), matched_ranks.tolist()
            )
        )


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge adjacent pieces, lowest rank first and leftmost on ties, in O(n log n) for n bytes.

    The pieces form a doubly linked list indexed by start offset. A heap entry is stale once its byte range no longer
    covers exactly two adjacent pieces.
    """
    size, get_rank = len(pre_token), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        left, right = prev_start[start], next_start[end]
        if left >= 0 and (rank := get_rank(pre_token[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
        if right <= size and (rank := get_rank(pre_token[start:right])) is not None:
            heapq.heappush(heap, (rank, start, right))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    There are no special tokens. Null and empty texts produce no ids, and rows with a duplicate or null ``doc_id`` are
    encoded independently. With ``packed``, ``ids`` is a binary value of little-endian uint32s instead of an array.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use half-size windows because the ids sent back to the JVM are larger than the input text.
        for window in pre_tokenize(batches, SPLIT_PATTERN.findall, window_share=0.5):
            distinct_encodings = vocabulary.encode(window.distinct)
            for batch, *pre_tokens in window.texts:
                ids, offsets = take_rows(*distinct_encodings, *pre_tokens)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_array(ids, offsets, packed),
                    }
                )

    schema = StructType(
        [
            docs.schema["doc_id"],
            *StructType.fromDDL(f"n_tokens long, ids {ids_type(packed)}"),
        ]
    )
    return map_batches(docs.select("doc_id", "text"), encode_batches, schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` (array or packed) to bytes, adding or replacing the ``decoded`` column.

    The output is binary because a slice of a text's ids may end in the middle of a character. A null ``ids`` value
    decodes to empty bytes; a null or out-of-vocabulary id decodes to U+FFFD.
    """
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    tokens = pa.array(
        [tokens_by_rank.get(rank, UNKNOWN_TOKEN) for rank in range(unknown_id + 1)],
        pa.large_binary(),
    )

    def decode_batch(ids_column: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(ids_column.type):
            ids, offsets = flatten_list_array(ids_column)
        else:
            data, byte_offsets = flatten_binary_array(ids_column)
            ids = data.view(TOKEN_ID_DTYPE)
            offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        decoded_bytes, token_offsets = flatten_binary_array(tokens.take(lookup_ids))
        return [binary_array(decoded_bytes, token_offsets[offsets])]

    return map_column(encoded, "ids", decode_batch, "decoded binary", encoded.columns)
