from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import minhash, queries
from docktide.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def compute_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def deduplicate_brute_force(rows, width, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [compute_shingles(text, width) for _, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if 0 < threshold_pct * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = compute_component_ids(ids, edges)
    return sort_rows(
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, shingle_sets, roots)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@settings(deadline=None)
@given(
    st.lists(st.text("aAéÉb \n\x0b\xa0\x00", max_size=30) | st.none(), max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = MinHashSettings(width).shingle_sets(pa.array(texts, pa.string()))
    sets = [compute_shingles(text, width) for text in texts]
    overlaps = minhash._intersection_sizes(hashes, offsets)
    assert np.diff(offsets).tolist() == list(map(len, sets))
    assert all(
        overlaps[i, j] == len(sets[i] & sets[j])
        for i, j in combinations(range(len(sets)), 2)
    )


def test_tensoring_reduces_minhash_count_and_half_key_collision_rate_matches_theory():
    config = MinHashSettings(width=1, threshold=0.8)
    m = config.n_half_keys
    key_size = config.half_key_size
    assert 20 * m * key_size < m * (m - 1) // 2 * 2 * key_size
    pairs = [
        make_numbered_words(start + shift, start + shift + 90)
        for start in range(0, 200_000, 100)
        for shift in (0, 10)
    ]
    half_keys = np.array(config.sketch(pa.array(pairs))[1].to_pylist())
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collisions.min() >= 2
    assert collisions.mean() == pytest.approx(m * 0.8**key_size, rel=0.03)
    assert collisions.var() == pytest.approx(
        m * 0.8**key_size * (1 - 0.8**key_size), rel=0.15
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "X"),
        (21, "two words"),
        (22, "Two\twords "),
        (23, "two words more"),
    ]
    rows += [(24, ""), (None, "x")]
    rows += [(30, make_numbered_words(0, 102)), (31, make_numbered_words(0, 87))]
    rows += [(32, make_numbered_words(200, 302)), (33, make_numbered_words(200, 286))]
    rows += [
        (70 - step, make_numbered_words(1000 + 7 * step, 1102 + 7 * step))
        for step in range(25)
    ]
    actual = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), MinHashSettings(3, 0.85)),
        *RESULT_COLUMNS,
    )
    assert actual == deduplicate_brute_force(rows, 3, 85)
    assert {
        (31, 85, 30, False),
        (33, 84, 33, True),
        (70, 100, 46, False),
        (24, 0, 24, True),
    } <= set(actual)


def test_skewed_buckets_are_verified_exactly_in_small_tiles(
    spark, tight_limits, monkeypatch
):
    """Cover a dense cluster, a sparse cluster, and texts that share a template but are not near-duplicates."""
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1) for seed in range(150)
    ]
    texts += [
        replace_random_words(generate_text(2, 150), seed, 1 + seed % 4)
        for seed in range(80)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 30)}"
        for seed in range(100)
    ]
    rows = list(enumerate(texts))
    tile_sizes = []
    original_verify = minhash._verify

    def measure_and_verify(tiles_df, config):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_verify(tiles_df, config)

    monkeypatch.setattr(minhash, "_verify", measure_and_verify)
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), block_weight=16),
        *RESULT_COLUMNS,
    ) == deduplicate_brute_force(rows, 5, 80)
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 4 * len(rows)


@pytest.mark.parametrize("limits", ["spark", "tight_limits"])
def test_keeps_one_row_per_cluster_and_preserves_columns(spark, request, limits):
    request.getfixturevalue(limits)
    text = generate_text(4, 200)
    unique_rows = [
        (1, text),
        (2, "unlike the other row with this id"),
        (3, None),
        (4, ""),
        (None, "no id"),
    ]
    duplicates = [
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (9, text.upper().replace("É", "é")),
        (None, text),
    ]
    docs_df = documents(spark, unique_rows + duplicates)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id", "text"
    ) == sort_rows(unique_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(result_df) == deduplicate_brute_force(rows, 3, 85)
