import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.arrays import lengths_to_offsets
from docktide.llm.block_max_wand import BlockMaxIndex
from docktide.llm.decontamination import (
    LeakSettings,
    prepare_benchmark_items,
    bm25_postings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

SHORT = generate_text(1, 15)
MEDIUM = generate_text(2, 50)
LONG = generate_text(3, 300)
BENCHMARK = [(1, SHORT), (2, MEDIUM), (2, MEDIUM), (3, LONG)]
BENCHMARK += [(4, None), (5, "?!"), (6, "long text"), (None, generate_text(4, 20))]


def make_benchmark_items(spark, rows=BENCHMARK):
    return prepare_benchmark_items(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def pad_with_filler_text(passage, n_prefix_words=100):
    return f"{generate_text(10, n_prefix_words)} {passage} {generate_text(11, 100)}"


@settings(deadline=None, max_examples=200)
@given(st.integers(0), st.integers(1, 60), st.integers(1, 80))
def test_block_max_wand_matches_exhaustive_scoring(seed, n_entries, threshold):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 20, (12, n_entries)) * (
        rng.random((12, n_entries)) < rng.random((12, 1))
    )
    impacts[:, 0] += 1
    query_terms = rng.random((20, 12)) < rng.random((20, 1))
    index = BlockMaxIndex.build(*np.nonzero(impacts), impacts[impacts > 0])
    hits = index.search(
        np.nonzero(query_terms)[1],
        lengths_to_offsets(query_terms.sum(axis=1)),
        threshold,
    )
    scores = query_terms @ impacts
    assert sorted(zip(*hits)) == sorted(
        zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    )


def test_block_maxima_skip_entries_that_list_maxima_cannot(monkeypatch):
    impacts = np.ones((3, 400), int)
    impacts[:, 399] = 10
    step_calls = []
    original_step = BlockMaxIndex._step
    monkeypatch.setattr(
        BlockMaxIndex,
        "_step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )
    hits = BlockMaxIndex.build(*np.nonzero(impacts), impacts.ravel()).search(
        np.arange(3), np.array([0, 3]), 20
    )
    assert list(zip(*hits)) == [(0, 399, 30)] and len(step_calls) < 110


def test_posting_weights_match_bm25_formula(spark):
    segments = [[1, 1, 2, 3], [1, 4], [5, 5, 5, 2, 1, 6]]
    items_df = spark.createDataFrame(
        list(enumerate(segments)), "item long, words array<long>"
    )
    expected = {}
    for item, words in enumerate(segments):
        for term, term_freq in Counter(words).items():
            doc_freq = sum(term in segment for segment in segments)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            expected[item, term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / 4))
            )
    postings = bm25_postings(items_df, 3, 12).collect()
    assert {(row.item, row.term): row.weight for row in postings} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_words", [150, 10**6])
def test_flags_contamination_at_any_offset_without_false_positives(spark, index_words):
    contaminated = [
        (pad_with_filler_text(SHORT, offset), [1]) for offset in range(65)
    ] + [
        (SHORT, [1]),
        (f"{generate_text(12, 40_000)} {MEDIUM}", [2]),
        (pad_with_filler_text(MEDIUM.upper().replace(" ", " —\n“")), [2]),
        (pad_with_filler_text(replace_random_words(MEDIUM, 1, 4)), [2]),
        (pad_with_filler_text(" ".join(MEDIUM.split()[:28])), [2]),
        (pad_with_filler_text(f"{LONG} and {SHORT}"), [1, 3]),
        (pad_with_filler_text(generate_text(4, 20)), []),
    ]
    clean = [
        pad_with_filler_text(" ".join(reversed(MEDIUM.split()))),
        pad_with_filler_text(" ".join(MEDIUM.split()[:7])),
        generate_text(13, 20_000),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([text for text, _ in contaminated], 100),
        *enumerate(clean, 200),
        (165, SHORT),
        (165, "x"),
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows),
        make_benchmark_items(spark),
        LeakSettings(index_words=index_words),
    )
    expected = [
        (doc_id, text in dict(contaminated), dict(contaminated).get(text, []))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_ids"
    ) == sort_rows(expected)


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text(5, 32)
    answer = generate_text(6, 32)
    benchmark_df = spark.createDataFrame(
        [(1, question, answer), (2, SHORT, None)], "item_id long, q string, a string"
    )
    docs_df = documents(
        spark,
        [
            pad_with_filler_text(f"{question}? Answer: {answer}"),
            pad_with_filler_text(question),
            pad_with_filler_text(answer),
            pad_with_filler_text(SHORT),
        ],
    )
    leaks_df = find_leaks(docs_df, prepare_benchmark_items(benchmark_df, "q", "a"))
    assert collect_sorted_rows(leaks_df.drop("text_key")) == [
        (0, 1, 1, 1, 1),
        (1, 1, 1, 1, 0),
        (2, 1, 1, 0, 1),
        (3, 2, 1, 1, 0),
    ]


def find_leaks_brute_force(texts, items, rule):
    for doc_id, text in enumerate(f" {text} " for text in texts):
        for item_id, (words, question_len) in enumerate(items):
            ngram_size, matched = min(rule.run_words, len(words)), np.zeros(
                len(words), bool
            )
            for i in range(len(words) - ngram_size + 1):
                if f" {' '.join(words[i : i + ngram_size])} " in text:
                    matched[i : i + ngram_size] = True
            overlaps = [
                int(part.sum()) / max(len(part), 1)
                for part in np.split(matched, [question_len])
            ]
            if matched.sum() >= rule.min_words and max(overlaps) >= rule.min_overlap:
                yield doc_id, item_id, *overlaps


@pytest.mark.parametrize(
    "answer_column, rule",
    [
        (False, LeakSettings()),
        (True, LeakSettings()),
        (True, LeakSettings(run_words=5, min_words=3, min_overlap=0.3)),
    ],
)
def test_partial_overlaps_match_brute_force(spark, answer_column, rule):
    items, texts = [], []
    for size in [3, 8, *range(15, 61), 300]:
        words = generate_text(1000 + size, size).split()
        if size % 5 == 0:
            words[-6:] = ["ba"] * 6
        question_len = (
            size * (size % 7) // 6 if answer_column else math.ceil(size * 3 / 4)
        )
        items.append((words, question_len))
        half = math.ceil(size / 2)
        excerpts = [
            words[question_len:],
            words[:half],
            words[-half:],
            words[: math.ceil(question_len / 2)],
            words[-8:],
        ]
        texts += [
            pad_with_filler_text(" ".join(excerpt), size)
            for excerpt in [*excerpts, words[-7:]]
        ]
        texts.append(
            f" {generate_text(14, 150)} ".join(
                " ".join(words[i : i + 5]) for i in range(0, half, 5)
            )
        )
    rows = [
        (item_id, *map(" ".join, (words, words[:n], words[n:])))
        for item_id, (words, n) in enumerate(items)
    ]
    benchmark_df = spark.createDataFrame(
        rows, "item_id long, text string, q string, a string"
    )
    prepared_items = (
        prepare_benchmark_items(benchmark_df, "q", "a")
        if answer_column
        else prepare_benchmark_items(benchmark_df)
    )
    leaks_df = find_leaks(documents(spark, texts), prepared_items, rule)
    expected = sort_rows(find_leaks_brute_force(texts, items, rule))
    assert (
        len(expected) > 200
        and collect_sorted_rows(leaks_df.drop("text_key", "score")) == expected
    )


def test_finds_all_benchmark_answers_in_single_document(spark):
    rows = [
        (item_id, " ".join(f"w{item_id}x{i}" for i in range(32)))
        for item_id in range(1200)
    ]
    docs_df = documents(
        spark, [" ".join(word for _, text in rows for word in text.split()[24:]), SHORT]
    )
    leaks_df = find_leaks(docs_df, make_benchmark_items(spark, rows))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == sort_rows(
        (0, item_id) for item_id, _ in rows
    )


def test_drops_only_contaminated_rows(spark, tight_limits):
    clean_rows = [(1, "same id, no leak"), (2, None), (2, None), (None, "no id")]
    docs_df = documents(
        spark, [*clean_rows, (1, pad_with_filler_text(SHORT)), (None, MEDIUM)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_items(spark))
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        documents(spark, []), make_benchmark_items(spark)
    ).isEmpty()
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, [SHORT]), make_benchmark_items(spark, []))
    ) == [(0, False, [], 0, 0, 0)]


def test_sample_corpus_matches_ngram_overlap_reference(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = sort_rows(
        (doc["doc_id"], not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])))
        for doc in docs
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
