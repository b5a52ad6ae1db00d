"""Tests for the toxicity classifier. The insults and groups in this file are fictional."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from docktide.llm import queries, toxicity
from docktide.llm.labelled import sample_labelled_docs
from docktide.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    compute_held_out_accuracy,
    sort_rows,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    write_corpus_with_flipped_labels,
)

# Each word is toxic with one group and non-toxic with the other, an XOR pattern that a linear model cannot represent.
INSULTS = ["slimy", "rusty"]
GROUPS = ["martians", "robots"]


def generate_examples(seeds):
    for seed in seeds:
        insult_idx, group_idx = random.Random(seed).choices([0, 1], k=2)
        yield f"{generate_text(seed, 10)} {INSULTS[insult_idx]} {generate_text(-seed, 10)} {GROUPS[group_idx]}.", int(
            insult_idx == group_idx
        )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*generate_examples(range(1, 600)))
    return documents(spark, texts), make_labels_df(spark, enumerate(labels))


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_factorization_machine_learns_interaction_that_linear_model_misses(
    training, model
):
    texts, labels = map(pa.array, zip(*generate_examples(range(1000, 1300))))
    linear_model = fit_toxicity(*training, replace(ToxicitySettings(), n_factors=0))
    assert np.mean((model.scores(texts) >= 0.5) == labels) > 0.98
    assert np.mean((linear_model.scores(texts) >= 0.5) == labels) < 0.8


def test_learns_interaction_only_terms_in_large_vocabulary(spark):
    # Each group appears in exactly half of the toxic texts and half of the non-toxic ones.
    cases = [
        ("slimy martians", 1),
        ("rusty robots", 1),
        ("slimy robots", 0),
        ("rusty martians", 0),
    ]
    cases += [("martians", 0), ("robots", 0)] * 2
    texts, labels = zip(
        *(
            (f"{generate_text(seed, 60)} {words}", label)
            for seed, (words, label) in enumerate(cases * 250)
        )
    )
    vocabulary = np.unique(toxicity.hashed_terms(pa.array(texts[:1600]))[0])
    assert len(vocabulary) > 2 * ToxicitySettings().max_terms
    model = fit_toxicity(
        documents(spark, texts[:1600]), make_labels_df(spark, enumerate(labels[:1600]))
    )
    assert (
        np.mean((model.scores(pa.array(texts[1600:])) >= 0.5) == labels[1600:]) > 0.98
    )


def test_term_selection_keeps_transitive_interactions_and_drops_noise(spark):
    cases = [
        ("oaf elf", 1),
        ("oaf", 0),
        ("elf imp", 0),
        ("elf imp", 0),
        ("oaf elf", 1),
        ("imp", 1),
        ("", 0),
        ("", 0),
    ]
    texts, labels = zip(
        *(
            (f"{generate_text(seed, 30)} {words}", label)
            for seed, (words, label) in enumerate(cases * 60)
        )
    )
    sample = sample_labelled_docs(
        documents(spark, texts), make_labels_df(spark, enumerate(labels)), len(texts)
    )
    expected = dict.fromkeys(toxicity.hashed_terms(pa.array(["oaf elf imp"]))[0])
    assert toxicity._select_informative_terms(sample, 1).to_pylist() == list(expected)


def test_gradients_match_finite_differences_of_explicit_pairwise_model():
    rng = np.random.default_rng(1)
    features = 2 * rng.random((7, 5)) * (rng.random((7, 5)) < 0.6)
    labels = rng.integers(2, size=(7, 1))
    parameters = [rng.normal(size=shape) for shape in ((1, 1), (5, 1), (5, 3))]

    def compute_loss(bias, weights, factors):
        interactions = np.einsum(
            "ri,ij,rj->r", features, np.triu(factors @ factors.T, 1), features
        )
        log_odds = bias + features @ weights + interactions[:, None]
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    base_loss = compute_loss(*parameters)
    for parameter, gradient in zip(
        parameters, toxicity._gradients(features, labels, *parameters)
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-7
            assert (compute_loss(*parameters) - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            parameter[index] -= 1e-7


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = "SLIMY " + "and so on " * 50_000 + "“Martians”"
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [*make_edge_case_rows(), (20, long_text)]), model
        )
    )
    assert len(scores) == len(make_edge_case_rows()) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[0]
        == dict(scores)[1]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert dict(scores)[20] > 0.9


def test_only_toxic_rows_are_dropped(spark, model):
    non_toxic_rows = [
        (1, "slimy robots"),
        (1, "slimy robots"),
        (None, "rusty martians"),
    ]
    docs_df = documents(
        spark, [*non_toxic_rows, (1, "rusty robots"), (None, "slimy martians")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == sort_rows(
        (*row, "extra") for row in non_toxic_rows
    )


@pytest.mark.parametrize("texts", [[], [None, "some text"]])
def test_model_trained_without_labels_predicts_non_toxic(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, []))
    )
    assert collect_sorted_rows(scored_df, "score") == [(pytest.approx(1 / 3),)] * len(
        texts
    )


def test_sample_is_bounded_and_resolves_conflicting_and_null_labels(spark, training):
    docs_df, labels_df = training
    sample = collect_sorted_rows(sample_labelled_docs(docs_df, labels_df, 50))
    assert len(sample) == 50 and sample == collect_sorted_rows(
        sample_labelled_docs(docs_df.repartition(7), labels_df, 50)
    )
    doc_rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (3, "unlabelled"),
        (None, "no id"),
        (4, "c"),
        (5, "c"),
        (6, "c"),
    ]
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, None),
        (3, None),
        (None, 1),
        (4, 1),
        (5, 0),
        (6, 0),
        (9, 1),
    ]
    docs_df = documents(spark, doc_rows)
    labels_df = make_labels_df(spark, label_rows)
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, 50), "text", "label"
    ) == [("", 0), ("a", 1), ("c", 0)]


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    """Use the largest sample corpus because the default one holds out only six toxic documents."""
    corpus_dir = str(Path(data_dir).with_name("sf0.1"))
    result = queries.toxicity_scores(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    non_toxic_accuracy, toxic_accuracy = compute_held_out_accuracy(
        result, corpus_dir, "toxic"
    )
    # Six of the 97 toxic documents contain no discriminative terms.
    assert non_toxic_accuracy > 0.99 and toxic_accuracy > 0.88
    assert collect_sorted_rows(result) == collect_sorted_rows(
        queries.toxicity_scores(
            spark, write_corpus_with_flipped_labels(corpus_dir, tmp_path)
        )
    )
