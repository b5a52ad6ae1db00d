import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import pre_tokens, queries
from docktide.llm.arrays import list_array, take_rows
from docktide.llm.token_counts import count_tokens, pre_token_stats
from docktide.llm.vocabularies import ByteLevelTokenizer, flatten_ids, vocabulary_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'-<|aZé×я1٣日🙂",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def encode_in_windows(tokenizer, texts):
    batches = (
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    )
    for window in pre_tokens.pre_tokenize(batches, tokenizer.split):
        encoded_pre_tokens = flatten_ids(
            map(tokenizer.encode, window.distinct.to_pylist())
        )
        for _, *sequence in window.texts:
            yield from list_array(
                *take_rows(*encoded_pre_tokens, *sequence)
            ).to_pylist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | st.none(),
        max_size=4,
    )
)
def test_chunking_preserves_token_ids(tokenizer, library_ids, texts):
    assert list(encode_in_windows(tokenizer, texts)) == list(map(library_ids, texts))


def test_code_points_up_to_cjk_match_library_next_to_letters_and_spaces(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(pre_tokens, "WINDOW_BYTES", 20_000)
    texts = [
        "".join(f" a{chr(code)}b{chr(code)} \n" for code in range(start, start + 256))
        for start in range(0, 0x3100, 256)
    ]
    assert list(encode_in_windows(tokenizer, texts)) == list(map(library_ids, texts))


@pytest.mark.parametrize("common_pre_tokens", [0, 5, 1000])
def test_edge_case_counts_match_library_in_both_join_tiers(
    spark, tokenizer, library_ids, common_pre_tokens
):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer, common_pre_tokens
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


def test_pre_token_stats_returns_one_row_per_distinct_pre_token(spark, tokenizer):
    stats_df = pre_token_stats(
        documents(spark, ["to be, to be", " be zqxj"]), tokenizer
    )
    assert collect_sorted_rows(stats_df) == sort_rows(
        [(b"to", 1, 1), (b" to", 1, 1), (b" be", 3, 1), (b",", 1, 1), (b" zqxj", 1, 4)]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_count_tokens_handles_corpus_without_text(spark, tokenizer, texts):
    assert collect_sorted_rows(count_tokens(documents(spark, texts), tokenizer)) == [
        (doc_id, 0, 0) for doc_id in range(len(texts))
    ]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(vocabulary_path("word_bpe_49k.json"))


def test_sample_corpus_token_counts_match_library(spark, data_dir, library_ids):
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(library_ids(doc["text"])))
        for doc in docs
    ]
    result = queries.document_token_counts(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert collect_sorted_rows(result) == sort_rows(
        (*row, row[2] > 512) for row in expected_counts
    )
