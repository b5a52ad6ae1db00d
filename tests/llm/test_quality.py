import numpy as np
import pyarrow as pa
import pytest

from docktide.llm import quality, queries
from docktide.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_quality,
    score_quality,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    compute_held_out_accuracy,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    write_corpus_with_flipped_labels,
)


def example(seed):
    """Return a synthetic (text, label) pair. Odd seeds produce text corrupted in one of three ways, with label 0."""
    words = generate_text(seed, 30 + seed % 50).split()
    corrupted = [
        " >> ".join(words),
        " ".join(f"{word.upper()}?!" for word in words),
        " ".join(sorted(words[:4] * 12)),
    ]
    return (corrupted[seed % 3], 0) if seed % 2 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(200)))
    return fit_quality(
        documents(spark, texts),
        make_labels_df(spark, enumerate(labels)),
        QualitySettings(max_rows=150),
    )


def make_knn_model(vectors, labels, n_neighbours):
    return QualityModel(
        None, None, None, np.array(vectors), np.array(labels), n_neighbours
    )


def test_classifies_unseen_clean_and_corrupted_text(model):
    texts, labels = map(pa.array, zip(*map(example, range(1000, 1300))))
    assert model.vectors.shape == (150, QualitySettings().dimensions)
    assert np.mean((model.scores(texts) >= 0.5) == labels) > 0.98


def test_votes_match_brute_force_knn():
    rng = np.random.default_rng(1)
    train_vectors, query_vectors = (
        quality._l2_normalize(rng.normal(size=(n_rows, 6))) for n_rows in (80, 30)
    )
    labels = rng.integers(2, size=80)
    nearest = [
        sorted(zip(train_vectors @ vector, labels), reverse=True)[:5]
        for vector in query_vectors
    ]
    expected = [
        sum(sim * label for sim, label in top_k) / sum(sim for sim, _ in top_k)
        for top_k in nearest
    ]
    np.testing.assert_allclose(
        make_knn_model(train_vectors, labels, 5).vote(query_vectors), expected
    )


def test_vote_includes_tied_neighbours_and_ignores_negative_similarity():
    assert make_knn_model([[1.0], [1.0], [1.0], [1.0]], [1, 0, 0, 0], 2).vote(
        np.array([[1.0], [-1.0]])
    ).tolist() == [0.25, 0]
    assert make_knn_model([[1.0], [-1.0]], [1, 0], 7).vote(
        np.array([[1.0]])
    ).tolist() == [1]


def test_top_eigenvectors_match_leading_singular_vectors():
    matrix = np.random.default_rng(1).normal(size=(200, 60)) * 0.8 ** np.arange(60)
    eigenvectors = quality._top_eigenvectors(
        matrix.T @ matrix, QualitySettings(dimensions=5)
    )
    np.testing.assert_allclose(
        np.abs(np.linalg.svd(matrix).Vh[:5] @ eigenvectors), np.eye(5), atol=1e-6
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    spam_suffixed_text = f"{generate_text(1, 2000)} " + "SPAM?! " * 100_000
    scores = collect_sorted_rows(
        score_quality(
            documents(
                spark,
                [
                    *make_edge_case_rows(),
                    (20, generate_text(1, 2000)),
                    (21, spam_suffixed_text),
                ],
            ),
            model,
        )
    )
    assert len(scores) == len(make_edge_case_rows()) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [round(dict(scores)[doc_id]) for doc_id in (0, 1, 2, 20, 21)] == [
        0,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["some text"], []), ([None, ""], [(0, 1)])]
)
def test_scores_are_zero_without_documents_labels_or_words(spark, texts, labels):
    docs_df = documents(spark, texts)
    assert collect_sorted_rows(
        score_quality(docs_df, fit_quality(docs_df, make_labels_df(spark, labels))),
        "score",
    ) == [(0,)] * len(texts)


def test_sample_corpus_has_high_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path
):
    result_df = queries.quality_scores(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert result_df.filter("predicted != int(score >= 0.3)").isEmpty()
    assert min(compute_held_out_accuracy(result_df, data_dir, "quality")) > 0.85
    assert_same_rows(
        result_df,
        queries.quality_scores(
            spark, write_corpus_with_flipped_labels(data_dir, tmp_path)
        ),
    )
