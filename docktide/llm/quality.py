"""Document quality scoring by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words and token shapes, since low quality shows in formatting as much as in wording. Its TF-IDF
vector is projected onto the top singular vectors of the labelled sample (Deerwester et al., 1990). The sample vectors
are broadcast, and documents are compared against all of them in blocks.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.arrays import (
    GOLDEN,
    flatten_binary_array,
    value_counts_per_row,
    list_array,
    mix64,
    offsets_to_row_indices,
    flatten_list_array,
)
from docktide.llm.frames import map_batches, map_column, slice_batches
from docktide.llm.labelled import sample_labelled_docs
from docktide.llm.words import BYTES, IS_SPACE, tokenize_alphanumeric, runs

TERM_BUCKETS = 1 << 18
BLOCK_ROWS = 128
POWER_ITERATIONS, SPARE_DIMENSIONS = 8, 16
# Cosine similarities that differ by less than this are treated as ties.
EPSILON = 1e-9
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    string.punctuation,
)
CLASS_OF_BYTE = np.uint64(
    np.select(
        [np.isin(BYTES, list(chars.encode())) for chars in BYTE_CLASSES], range(1, 6)
    )
)
LENGTH_CLASSES = np.array([2, 4, 8, 16])


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    The broadcast model holds ``dimensions`` values for each of at most ``max_rows`` texts and ``max_terms`` terms.
    """

    max_rows: int = 10_000
    max_terms: int = 2048
    dimensions: int = 48
    neighbours: int = 7
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-nearest-neighbour quality model.

    ``slots`` maps hash buckets to vocabulary indices (-1 if unused), ``idf`` holds the term weights, and ``axes`` is
    the projection matrix. ``vectors`` and ``labels`` hold the training sample.
    """

    slots: np.ndarray
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        blocks = _dense_blocks(*_tf_idf(texts, self.slots, self.idf), len(self.idf))
        return np.concatenate(
            [self.vote(_l2_normalize(block @ self.axes)) for block in blocks]
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's k nearest neighbours, including ties at rank k."""
        if not len(self.labels):
            return np.zeros(len(vectors))
        similarities = vectors @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        cutoffs = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - EPSILON, EPSILON
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= cutoffs), len(self.labels)
        )
        weights = similarities[rows, cols]
        positive, total = (
            np.bincount(rows, votes, len(vectors))
            for votes in (weights * self.labels[cols], weights)
        )
        return positive / np.maximum(total, EPSILON)


def term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every word and token shape.

    A shape encodes the character classes of a token's first and last bytes, its length bucket, and whether it repeats
    the previous token.
    """
    data, offsets = flatten_binary_array(texts)
    words = tokenize_alphanumeric(texts)
    tokens = runs(data, offsets, ~IS_SPACE.take(data))
    hashes = tokens.hashes()
    rows = offsets_to_row_indices(tokens.bounds)
    shapes = np.searchsorted(
        LENGTH_CLASSES, tokens.ends - tokens.starts, side="right"
    ).astype(np.uint64)
    shapes = (
        shapes << 8
        | CLASS_OF_BYTE[data[tokens.starts]] << 4
        | CLASS_OF_BYTE[data[tokens.ends - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    terms = np.concatenate([words.hashes(), mix64(shapes + GOLDEN)])
    return (terms % TERM_BUCKETS).astype(np.int32), np.concatenate(
        [offsets_to_row_indices(words.bounds), rows]
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit IDF weights on all documents, and the projection and neighbour vectors on a bounded labelled sample.

    ``labels`` has the columns ``doc_id`` and ``label``, where 1 marks a high-quality text.
    """
    bucket_to_index, idf = _fit_vocabulary(docs, settings.max_terms)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        columns, weights, offsets = _tf_idf(texts, bucket_to_index, idf)
        return [list_array(columns, offsets), list_array(weights, offsets)]

    sample = sample_labelled_docs(docs, labels, settings.max_rows)
    features = map_column(
        sample,
        "text",
        vectorize,
        "slots array<int>, weights array<double>",
        ["ticket", "label"],
    )
    table = features.toArrow().sort_by("ticket")
    sparse_matrix = (
        flatten_list_array(table["slots"])[0],
        *flatten_list_array(table["weights"]),
        len(idf),
    )
    gram = np.zeros((len(idf), len(idf)))
    for block in _dense_blocks(*sparse_matrix, block_rows=1024):
        gram += block.T @ block
    axes = _top_eigenvectors(gram, settings)
    vectors = np.vstack(
        [
            np.empty((0, axes.shape[1])),
            *(_l2_normalize(block @ axes) for block in _dense_blocks(*sparse_matrix)),
        ]
    )
    return QualityModel(
        bucket_to_index,
        idf,
        axes,
        vectors,
        table["label"].to_numpy(),
        settings.neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row's full text, without a shuffle.

    A text with no similar labelled text scores 0. This includes null and empty texts, and every text if the model has
    no labels.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(QualityModel(**model_broadcast.value).scores(texts))]

    return map_column(docs, "text", score, "score double", ["doc_id"])


def _fit_vocabulary(docs: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket-to-index mapping and IDF weights for the top ``max_terms`` buckets by document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(TERM_BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                n_docs,
                value_counts_per_row(*term_buckets(batch["text"]), len(batch))[0],
                1,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_doc_frequencies, "bucket long, n_docs long"
    )
    doc_frequencies = partial_counts.groupBy("bucket").agg(
        F.sum("n_docs").alias("n_docs")
    )
    top_buckets = (
        doc_frequencies.orderBy(F.desc("n_docs"), "bucket").limit(max_terms).toArrow()
    )
    bucket_to_index = np.full(TERM_BUCKETS, -1, np.int32)
    bucket_to_index[top_buckets["bucket"].to_numpy()] = np.arange(len(top_buckets))
    return bucket_to_index, 1 + np.log(docs.count() / top_buckets["n_docs"].to_numpy())


def _tf_idf(
    texts: pa.Array, bucket_to_index: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return TF-IDF vectors as CSR column indices, weights and row offsets, using square-root term frequencies."""
    buckets, rows = term_buckets(texts)
    in_vocab = np.flatnonzero(bucket_to_index[buckets] >= 0)
    columns, counts, offsets = value_counts_per_row(
        bucket_to_index[buckets[in_vocab]], rows[in_vocab], len(texts)
    )
    return columns, np.sqrt(counts) * idf[columns], offsets


def _dense_blocks(
    columns: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    n_columns: int,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[np.ndarray]:
    for start in range(0, len(offsets) - 1, block_rows):
        indptr = offsets[start : start + block_rows + 1]
        block = np.zeros((len(indptr) - 1, n_columns))
        block[offsets_to_row_indices(indptr), columns[indptr[0] : indptr[-1]]] = (
            weights[indptr[0] : indptr[-1]]
        )
        yield _l2_normalize(block)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)


def _top_eigenvectors(gram: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """Compute the top eigenvectors of a Gram matrix by subspace iteration."""
    basis = np.random.default_rng(settings.seed).normal(
        size=(len(gram), settings.dimensions + SPARE_DIMENSIONS)
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(gram @ basis).Q
    return (
        basis
        @ np.linalg.eigh(basis.T @ gram @ basis).eigenvectors[:, ::-1][
            :, : settings.dimensions
        ]
    )
