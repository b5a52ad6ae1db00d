import hashlib
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    merge_bytes,
)
from docktide.llm.perfect_hash import PerfectHash
from docktide.llm.vocabularies import vocabulary_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(vocabulary_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def tiktoken_ids(vocabulary):
    pattern = SPLIT_PATTERN.pattern
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None)
@given(
    st.sets(st.binary(max_size=20), min_size=1, max_size=200),
    st.sets(st.binary(max_size=20)),
)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, other_keys):
    table = PerfectHash.build(pa.array(list(keys), pa.binary()))
    assert sorted(table.find(pa.array(list(keys), pa.binary()))) == list(
        range(len(keys))
    )
    assert (table.find(pa.array(list(other_keys - keys), pa.binary())) == -1).all()


def test_each_vocabulary_token_encodes_to_single_id(vocabulary):
    ids, offsets = vocabulary.encode(pa.array(list(vocabulary.ranks), pa.binary()))
    assert (
        ids.tolist() == list(vocabulary.ranks.values())
        and (np.diff(offsets) == 1).all()
    )


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    ids, _ = Vocabulary.of(SINGLE_BYTE_VOCAB | {b"xyz": 256}).encode(
        pa.array([b"xyz", b"xyzz"])
    )
    assert ids.tolist() == [256, *b"xyzz"]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=30),
)
def test_heap_merge_matches_naive_bpe(tokens, word):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [bytes([byte]) for byte in word.encode()]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    assert merge_bytes(word.encode(), ranks) == [ranks[piece] for piece in pieces]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_VOCAB | {b"ab": 7}])
def test_rejects_vocabulary_that_cannot_round_trip(ranks):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of(ranks)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, tiktoken_ids):
    unicode_text = "".join(
        f" a{chr(code_point)}b{chr(code_point)} \n" for code_point in range(0x800)
    )
    rows = [*make_edge_case_rows(), (99, unicode_text)]
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, len(tiktoken_ids(text)), tiktoken_ids(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    rows = [
        (1, None, "stale"),
        (2, [token_id, None, -1, 10**6, token_id], "stale"),
        (3, [], "stale"),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>, decoded string"),
        vocabulary,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (1, b""),
        (2, "a���a".encode()),
        (3, b""),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert decode_ids(
        encode_texts(documents(spark, []), vocabulary, packed=True), vocabulary
    ).isEmpty()


def test_sample_corpus_matches_tiktoken(spark, data_dir, tiktoken_ids):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = tiktoken_ids(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = queries.byte_bpe_round_trip(spark, data_dir)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert collect_sorted_rows(result_df) == sort_rows(expected)
