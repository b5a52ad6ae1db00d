import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.token_shards import Shard, TokenStore, write_token_shards
from docktide.llm.wavelet import WaveletMatrix
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

EOS_TOKEN_ID = 50256
LENGTHS = [0, 1, 63, 64, 511, 512, 513, 1024, 3000]
ROWS = [
    *make_edge_case_rows(),
    *((200 - seed, generate_text(seed, 60)) for seed in range(40)),
]


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("token shards") / "100% new")
    write_token_shards(
        documents(spark, ROWS), tokenizer, output_dir, EOS_TOKEN_ID, shard_tokens=500
    )
    return TokenStore.open(spark, output_dir)


@pytest.fixture(scope="module")
def stored(store):
    return store.documents().orderBy("start").collect()


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from(LENGTHS), st.sampled_from([1, 2, 5, 256, 70_000]), st.integers(0)
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet_size, seed):
    values = np.random.default_rng(seed).integers(alphabet_size, size=length)
    matrix = WaveletMatrix.build(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {0, -1, alphabet_size, 1 << 20, *values[:5].tolist()}:
        positions = np.flatnonzero(values == value)
        assert matrix.count(value) == len(positions)
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    store, stored, library_ids
):
    assert store.manifest.count() > 5
    assert sort_rows((doc.doc_id, doc.ids) for doc in stored) == sort_rows(
        (doc_id, [*library_ids(text), EOS_TOKEN_ID]) for doc_id, text in ROWS
    )
    assert [doc.doc_id for doc in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [doc.start for doc in stored] == np.cumsum(
        [0, *(len(doc.ids) for doc in stored)]
    )[:-1].tolist()


def test_lookups_match_token_stream(store, stored):
    stream = [
        (token, doc.doc_id, offset)
        for doc in stored
        for offset, token in enumerate(doc.ids)
    ]
    tokens = [token for token, _, _ in stream]
    start = len(tokens) - 1500
    target_token = tokens[-5]
    assert collect_sorted_rows(store.tokens_between(start, 10**9)) == sort_rows(
        enumerate(tokens[start:], start)
    )
    assert collect_sorted_rows(
        store.counts([EOS_TOKEN_ID, target_token, 60_000])
    ) == sort_rows(
        (token, tokens.count(token)) for token in (EOS_TOKEN_ID, target_token, 60_000)
    )
    assert collect_sorted_rows(store.occurrences(target_token)) == sort_rows(
        (position, doc_id, offset)
        for position, (token, doc_id, offset) in enumerate(stream)
        if token == target_token
    )


def test_shard_is_smaller_than_raw_ids_and_detects_corruption(store, tmp_path):
    largest_shard = store.manifest.orderBy("n_tokens", ascending=False).first()
    content = Path(store.folder.removeprefix("file:"), largest_shard.file).read_bytes()
    assert len(content) == largest_shard.n_bytes < 2 * largest_shard.n_tokens
    # These files are corrupted on purpose.
    for corrupted in (
        content[:10],
        content[:-3],
        content[:-1] + bytes([content[-1] ^ 1]),
        b"PAR1" + content[4:],
    ):
        (tmp_path / "broken.wm").write_bytes(corrupted)
        with pytest.raises(ValueError, match="shard"):
            Shard.read(f"file:{tmp_path}/broken.wm")


def test_rejects_non_empty_output_directory(spark, tokenizer, store):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["more"]), tokenizer, store.folder)


def test_empty_input_produces_empty_store(spark, tokenizer, out):
    assert (
        write_token_shards(documents(spark, []), tokenizer, out).documents().isEmpty()
    )


def test_sample_corpus_round_trip_matches_library(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*library_ids(doc["text"]), 0]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    result = queries.token_shard_round_trip(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert collect_sorted_rows(result) == sort_rows(expected)
