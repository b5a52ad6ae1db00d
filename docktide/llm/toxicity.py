"""Toxicity classification with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent factor vector, and every pair of terms in a text adds the dot product of
their vectors to the log-odds. An insult combined with a group mention can therefore score higher than the sum of their
individual contributions.

Terms keep their full 64-bit hashes. With a fixed-size hash table, every long text would contain a non-toxic word that
collides with an insult. Instead, the model selects the terms with the highest information gain, plus every term that
is informative in combination with an already selected term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.arrays import (
    distinct_per_row,
    hash_spans,
    list_array,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    flatten_list_array,
)
from docktide.llm.frames import map_column, unique_column_name
from docktide.llm.labelled import sample_labelled_docs
from docktide.llm.words import count_known_terms, tokenize_alphanumeric
from docktide.storage import materialize

STEM_BYTES = (4, 5, 6, 7)
INITIAL_FACTOR_SCALE, MIN_LOG_RATIO = 0.02, 0.5
MOMENTUM_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the toxicity model.

    Training collects term counts for up to ``max_rows`` labelled documents to the driver, covering the top
    ``max_terms`` terms and all their interaction terms.

    Regularization is an adaptive lasso on the weights and a group lasso on each term's factors. Both penalties scale
    with the inverse square root of the row count, like gradient noise. They shrink most terms to exactly 0, so the many
    non-toxic terms in a long text do not affect its score.
    """

    max_rows: int = 20_000
    max_terms: int = 2048
    n_factors: int = 8
    weight_penalty: float = 0.25
    factor_penalty: float = 0.2
    steps: int = 600
    batch_size: int = 256
    learning_rate: float = 0.15
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine, with one row of ``weights`` and ``factors`` per term hash."""

    terms: pa.Array
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Pairwise interactions take time linear in the text length."""
        term_ids, counts, offsets = count_known_terms(self.terms, *hashed_terms(texts))
        features = _saturate_counts(counts)
        vectors = features[:, None] * self.factors[term_ids]
        term_scores = (
            features * self.weights[term_ids] - np.square(vectors).sum(axis=1) / 2
        )
        interactions = np.square(reduce_rows(np.add, vectors, offsets)).sum(axis=1) / 2
        return _sigmoid(
            self.bias + reduce_rows(np.add, term_scores, offsets) + interactions
        )


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and stem hashes with per-text offsets. Stems let the model match unseen inflections."""
    words = tokenize_alphanumeric(texts)
    stems = (
        hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + size)
        )
        for size in STEM_BYTES
    )
    terms = np.column_stack([words.hashes(), *stems])
    return terms.view(np.int64).ravel(), terms.shape[1] * words.bounds


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents that appear in ``labels`` (doc_id, label).

    If there are no labels, the model scores every text 1/3.
    """
    sample_df = sample_labelled_docs(docs, labels, settings.max_rows)
    terms = _select_informative_terms(sample_df, settings.max_terms)

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        term_ids, counts, offsets = count_known_terms(terms, *hashed_terms(texts))
        return [
            list_array(term_ids, offsets),
            list_array(counts.astype(np.int32), offsets),
        ]

    counts_df = map_column(
        sample_df,
        "text",
        count_terms,
        "slots array<int>, counts array<int>",
        ["ticket", "label"],
    )
    bias, weights, factors = fit_factorization_machine(
        counts_df.toArrow().sort_by("ticket"), len(terms), settings
    )
    is_nonzero = (weights != 0) | factors.any(axis=1)
    return ToxicityModel(
        terms.filter(is_nonzero), bias, weights[is_nonzero], factors[is_nonzero]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row's full text, without a shuffle.

    Texts that are null, empty or contain no model terms are scored from the bias alone.
    """
    return map_column(
        docs,
        "text",
        lambda texts: [pa.array(model.scores(texts))],
        "score double",
        ["doc_id"],
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    score_col = unique_column_name(docs, "score")
    scored_df = map_column(
        docs,
        "text",
        lambda texts: [pa.array(model.scores(texts))],
        f"{score_col} double",
        docs.columns,
    )
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def fit_factorization_machine(
    table: pa.Table, n_terms: int, settings: ToxicitySettings
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, weights and factors with proximal Adam on a table of ``slots``, ``counts`` and ``label``."""
    (term_ids, offsets), (counts, _), labels = (
        flatten_list_array(table["slots"]),
        flatten_list_array(table["counts"]),
        table["label"].to_numpy(),
    )
    rng = np.random.default_rng(settings.seed)
    # The prior favours the non-toxic class when there is no evidence.
    bias = np.full(
        (1, 1), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    )
    weights = np.zeros((n_terms, 1))
    factors = rng.normal(0, INITIAL_FACTOR_SCALE, (n_terms, settings.n_factors))
    params = (bias, weights, factors)
    penalties = (
        0,
        settings.weight_penalty
        / _squared_log_count_ratios(term_ids, offsets, labels, n_terms),
        settings.factor_penalty,
    )
    exp_avgs = [np.zeros_like(param) for param in params]
    exp_avg_sqs = [np.zeros((len(param), 1)) for param in params]

    for step in range(settings.steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=settings.batch_size)
        lengths = offsets[batch + 1] - offsets[batch]
        indices = concat_ranges(offsets[batch], lengths)
        features = np.zeros((len(batch), n_terms), np.float32)
        features[np.repeat(np.arange(len(batch)), lengths), term_ids[indices]] = (
            _saturate_counts(counts[indices])
        )
        grads = _gradients(features, labels[batch, None], *params)

        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        # Factors near 0 have very small gradients, so warm up the regularization to give them time to grow.
        penalty_scale = min(1, 3 * step / settings.steps) ** 2 / np.sqrt(len(labels))
        for param, grad, exp_avg, exp_avg_sq, penalty in zip(
            params, grads, exp_avgs, exp_avg_sqs, penalties
        ):
            exp_avg += (1 - MOMENTUM_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - SQUARE_DECAY) * (
                np.square(grad).sum(axis=1, keepdims=True) - exp_avg_sq
            )
            step_size = learning_rate / (
                np.sqrt(exp_avg_sq / (1 - SQUARE_DECAY ** (step + 1))) + 1e-8
            )
            param -= step_size * exp_avg
            norms = np.linalg.norm(param, axis=1, keepdims=True)
            param *= np.maximum(
                1 - step_size * penalty_scale * penalty / np.maximum(norms, 1e-12), 0
            )
    return bias.item(), weights.ravel(), factors


def _squared_log_count_ratios(
    term_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the squared log ratio of each term's smoothed frequency in toxic versus non-toxic texts."""
    toxic_prior = (labels.sum() + 1) / (len(labels) + 2)
    n_toxic = np.bincount(term_ids, labels[offsets_to_row_indices(offsets)], n_terms)
    n_total = np.bincount(term_ids, minlength=n_terms)
    ratios = (n_toxic / toxic_prior + 1) / ((n_total - n_toxic) / (1 - toxic_prior) + 1)
    return np.maximum(np.log(ratios), MIN_LOG_RATIO)[:, None] ** 2


def _gradients(
    features: np.ndarray,
    labels: np.ndarray,
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean log loss gradients for the bias, weights and factors, given a batch's feature matrix."""
    sq_features = np.square(features)
    sq_norms = np.square(factors).sum(axis=1, keepdims=True, dtype=features.dtype)
    linear, factor_sums = np.hsplit(
        features @ np.hstack([weights, factors], dtype=features.dtype), [1]
    )
    interactions = (
        np.square(factor_sums).sum(axis=1, keepdims=True) - sq_features @ sq_norms
    ) / 2
    errors = ((_sigmoid(bias + linear + interactions) - labels) / len(labels)).astype(
        features.dtype
    )
    weight_grads, raw_factor_grads = np.hsplit(
        features.T @ np.hstack([errors, errors * factor_sums]), [1]
    )
    return (
        errors.sum(keepdims=True),
        weight_grads,
        raw_factor_grads - sq_features.T @ errors * factors,
    )


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Saturate term frequencies: a single occurrence maps to 1, and any count stays below 2."""
    return 2 - 1 / counts


def _select_informative_terms(sample_df: DataFrame, max_terms: int) -> pa.Array:
    """Select the top ``max_terms`` terms by information gain, among those that occur in at least two texts.

    Then iteratively add terms that interact with the selected ones, until no new terms are found.
    """

    def extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*distinct_per_row(*hashed_terms(texts)))]

    def total_entropy(n_texts: Column, n_toxic: Column) -> Column:
        total, toxic, non_toxic = (
            n * F.log(F.greatest(n, F.lit(1)))
            for n in (n_texts, n_toxic, n_texts - n_toxic)
        )
        return total - toxic - non_toxic

    count_exprs = [
        F.count("*").alias("n_texts"),
        F.count_if(F.col("label") == 1).alias("n_toxic"),
    ]
    total_texts, total_toxic = sample_df.agg(*count_exprs).first()
    doc_terms_df = map_column(
        sample_df,
        "text",
        extract_distinct_terms,
        "terms array<long>",
        ["ticket", "label"],
    )
    by_term = doc_terms_df.select(
        "ticket", "label", F.explode("terms").alias("term")
    ).groupBy("term")
    terms_df = materialize(
        by_term.agg(*count_exprs, F.collect_list("ticket").alias("tickets")).filter(
            "n_texts > 1"
        )
    )
    n_texts = F.col("n_texts")
    n_toxic = F.col("n_toxic")
    split_entropy = total_entropy(n_texts, n_toxic) + total_entropy(
        total_texts - n_texts, total_toxic - n_toxic
    )

    labels = sample_df.select("ticket", "label").toArrow().sort_by("ticket")
    selected = pa.array([], pa.int64())
    new_terms = terms_df.orderBy(split_entropy, "term").limit(max_terms).toArrow()
    while len(new_terms):
        selected = pa.concat_arrays([selected, *new_terms["term"].chunks])
        # Correct for multiple comparisons: the best of n uninformative pairs gains about log n by chance.
        candidates = _find_interaction_terms(
            terms_df, new_terms, labels, chance=np.log(terms_df.count() * len(selected))
        )
        new_terms = candidates.filter(
            pc.invert(pc.is_in(candidates["term"], selected))
        ).sort_by("term")
    return selected


def _find_interaction_terms(
    terms_df: DataFrame, anchors: pa.Table, labels: pa.Table, chance: float
) -> pa.Table:
    """Return the terms whose information gain exceeds ``chance`` within the texts containing one of the ``anchors``.

    ``terms_df`` and ``anchors`` both have a ``term`` column and a ``tickets`` column identifying the texts that contain
    the term. ``labels`` must be sorted by ``ticket``.
    """
    sample_keys = labels["ticket"].to_numpy()
    is_toxic = labels["label"].to_numpy() == 1
    # One row per text, and one bit per anchor.
    anchor_bitmap = np.zeros((len(sample_keys), (len(anchors) + 7) // 8), np.uint8)
    anchor_counts = np.zeros((2, len(anchors)), np.int64)
    for anchor_index, anchor_keys in enumerate(anchors["tickets"]):
        rows = np.searchsorted(sample_keys, anchor_keys.values)
        anchor_bitmap[rows, anchor_index // 8] |= 128 >> anchor_index % 8
        anchor_counts[:, anchor_index] = is_toxic[rows].sum(), (~is_toxic[rows]).sum()

    def max_gain(rows: np.ndarray) -> float:
        class_bits = (
            np.unpackbits(anchor_bitmap[rows[is_toxic[rows] == label]], axis=1)
            for label in (True, False)
        )
        joint_counts = np.array(
            [
                bits.sum(axis=0, dtype=np.min_scalar_type(len(rows)))
                for bits in class_bits
            ]
        )
        matched = np.flatnonzero(joint_counts.any(axis=0))
        totals = anchor_counts.take(matched, axis=1)
        joint = joint_counts.take(matched, axis=1).astype(np.int64)
        return (
            _total_entropy(*totals)
            - _total_entropy(*joint)
            - _total_entropy(*(totals - joint))
        ).max(initial=0)

    def compute_gains(key_lists: pa.Array) -> list[pa.Array]:
        keys, offsets = flatten_list_array(key_lists)
        return [
            pa.array(
                map(
                    max_gain,
                    np.split(np.searchsorted(sample_keys, keys), offsets[1:-1]),
                ),
                pa.float64(),
            )
        ]

    gains_df = map_column(
        terms_df, "tickets", compute_gains, "gain double", ["term", "tickets"]
    )
    return gains_df.filter(F.col("gain") > chance).toArrow()


def _total_entropy(n_toxic: np.ndarray, n_non_toxic: np.ndarray) -> np.ndarray:
    """Return the label entropy for the given class counts, multiplied by the number of texts."""
    total, toxic, non_toxic = (
        n * np.log(np.maximum(n, 1))
        for n in (n_toxic + n_non_toxic, n_toxic, n_non_toxic)
    )
    return total - toxic - non_toxic


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
