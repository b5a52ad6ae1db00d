"""Vocabulary files, and the two forms in which token ids are handed out."""

import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docktide.llm.arrays import binary_array, list_array
from docktide.llm.pre_tokens import CUT_MARKS

TOKEN_ID_DTYPE = np.dtype("<u4")
# Byte-level vocabularies spell a visible Latin-1 byte as itself, and the others in turn as U+0100 and up.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelTokenizer:
    """A byte-level BPE file of the tokenizers library, with its splitting and its merging as separate steps.

    The file is read once, where the job is submitted. Raises ``ValueError`` for one that normalizes text, or that has
    an added token which could be mistaken for a plain word or be cut into chunks.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        splitter = settings["pre_tokenizer"] or {}
        if (
            [splitter.get(name) for name in ("type", "use_regex", "add_prefix_space")]
            != ["ByteLevel", True, False]
            or settings["normalizer"]
            or settings["model"].get("dropout")
            or not all(map(_is_one_chunk, settings["added_tokens"]))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.model = tokenizer.model
        self.added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        longest_first = (
            re.escape(token.decode())
            for token in sorted(self.added, key=len, reverse=True)
        )
        self.around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def split(self, text: str) -> list[str]:
        """The pre-tokens. As in the library, the string of an added token is one of them wherever it stands."""
        pre_tokens = []
        for number, part in enumerate(self.around_added.split(text)):
            spans = (
                [(0, len(part))]
                if number % 2
                else [span for _, span in self.pre_tokenizer.pre_tokenize_str(part)]
            )
            pre_tokens += [part[start:end] for start, end in spans]
        return pre_tokens

    def count_pieces(self, pre_token: bytes) -> int:
        return 1 if pre_token in self.added else len(self._pieces(pre_token))

    def encode(self, pre_token: bytes) -> list[int]:
        return (
            [self.added[pre_token]]
            if pre_token in self.added
            else [piece.id for piece in self._pieces(pre_token)]
        )

    def _pieces(self, pre_token: bytes) -> list:
        return self.model.tokenize(pre_token.decode("latin-1").translate(BYTE_ALPHABET))


def flatten_ids(rows: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of lists of ids, without holding more than one of the lists."""
    ids, bounds = array("I"), array("q", [0])
    for row in rows:
        ids.fromlist(row)
        bounds.append(len(ids))
    return np.array(ids, TOKEN_ID_DTYPE), np.array(bounds)


def ids_type(packed: bool) -> str:
    """Token ids are an array, or packed as little-endian unsigned 32-bit integers, the way data loaders map them."""
    return "binary" if packed else "array<int>"


def ids_array(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    return (
        binary_array(ids.astype(TOKEN_ID_DTYPE), bounds)
        if packed
        else list_array(ids.astype(np.int32), bounds)
    )


def _is_one_chunk(token: dict) -> bool:
    content = token["content"]
    return not (
        token["lstrip"] or token["rstrip"] or token["single_word"] or content.isalpha()
    ) and not any(sign.isspace() or sign in CUT_MARKS for sign in content)
