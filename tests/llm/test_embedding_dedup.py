import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from docktide.llm import queries
from docktide.llm.embedding_dedup import (
    CosineComparison,
    near_duplicate_vectors,
    principal_axes,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import sort_rows, compute_component_ids


def table(spark, rows):
    """Build an embeddings DataFrame with extra columns to test name collisions."""
    schema = "vec_id long, embedding array<double>, label int, key int, n_links int, copies int"
    return spark.createDataFrame([(*row, 7, 7, 7) for row in rows], schema)


def deduplicate_brute_force(rows, threshold):
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            unit_vectors[i] = (label, len(vector)), np.array(vector) / math.hypot(
                *vector
            )
    edges = [
        (src, dst)
        for src, (src_group, a) in unit_vectors.items()
        for dst, (dst_group, b) in unit_vectors.items()
        if src != dst and src_group == dst_group and a @ b >= threshold
    ]
    ids = [vec_id for vec_id, _, _ in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows)).tolist()
    roots = compute_component_ids(ids, edges)
    return sort_rows(
        (vec_id, n_links, root, vec_id == root)
        for vec_id, n_links, root in zip(ids, degrees, roots)
    )


def generate_clustered_embeddings(n_rows, dimensions):
    """Generate noisy clusters, with about a third of rows in one and many cosine similarities near the threshold."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dimensions)) * np.linspace(2, 0.2, dimensions)
    return centroids[np.maximum(rng.integers(-15, 30, n_rows), 0)] + 0.4 * rng.normal(
        size=(n_rows, dimensions)
    )


def test_many_small_tiles_match_brute_force(spark):
    rows = [
        (900 - i, vector.tolist(), i % 5 // 4)
        for i, vector in enumerate(generate_clustered_embeddings(500, 12))
    ]
    expected = deduplicate_brute_force(rows, 0.93)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 400
    assert (
        collect_sorted_rows(near_duplicate_vectors(table(spark, rows), block_rows=25))
        == expected
    )


def test_edge_case_vectors_match_brute_force(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(5, [3.0, 4.0], 1), (5, [3.0, 4.0], 1), (None, [3.0, 4.0], 1)]
    rows += [(4, [3e300, 4e300], 1), (6, [3e-300, 4.1e-300], 1)]
    rows += [
        (1, [3.0, 4.0], None),
        (2, [3.0, 4.0], None),
        (3, [3.0, 4.0], 2),
        (5, [-3.0, -4.0], 1),
    ]
    rows += [(7, [3.0, 4.0, 0.0], 1), (8, [3.0, 4.0, 0.1], 1), (9, [2.0], 1)]
    actual = collect_sorted_rows(near_duplicate_vectors(table(spark, rows)))
    assert actual == deduplicate_brute_force(rows, 0.93)
    assert {
        (5, 4, 4, False),
        (2, 0, 2, True),
        (8, 1, 7, False),
        (14, 0, 14, True),
    } <= set(actual)


def test_principal_axes_are_orthonormal_and_sorted_by_descending_variance(spark):
    vectors = generate_clustered_embeddings(300, 8)
    axes = principal_axes(table(spark, [(0, vector.tolist(), 0) for vector in vectors]))
    np.testing.assert_allclose(axes.T @ axes, np.eye(8), atol=1e-12)
    assert (
        np.diff(
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes).var(
                axis=0
            )
        )
        < 0
    ).all()


def test_vectors_similar_only_in_trailing_dimensions_are_not_pruned():
    vectors = pa.array([[0.1, 0, 0, 1], [-0.1, 0, 0, 1], [1, 0, 0, 0.1]])
    tile = pa.table(
        {"key": [b"a", b"b", b"c"], "embedding": vectors, "copies": [1, 5, 1]}
    )
    tile = tile.append_column("left", [[True, False, False]]).append_column(
        "right", [[False, True, True]]
    )
    matches = CosineComparison(0.93, np.eye(4)).compare(tile)
    assert matches.to_pydict() == {
        "key": [b"a", b"b"],
        "other": [b"a", b"a"],
        "n_links": [5, 1],
    }


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [])).isEmpty()


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    result_df = queries.near_duplicate_embeddings(spark, data_dir, threshold=0.35)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(result_df) == deduplicate_brute_force(rows, 0.35)
