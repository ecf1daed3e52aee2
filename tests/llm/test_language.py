"""Tests for language identification: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from mirrorhouse.llm.byte_cnn import ByteCnn
from mirrorhouse.llm.language import identify_languages, train_language_model
from mirrorhouse.llm.queries import predicted_languages
from tests.llm.corpus import make_documents_df, generate_text
from tests.support.compare import assert_rows_equal

# Syllables for two synthetic languages.
NORTH = "sk ø rn ge th ald"
SOUTH = "za qui ño ble ci o"
LABELLED_ROWS = [
    (n, generate_text(n, 50, NORTH if n % 2 else SOUTH), "north" if n % 2 else "south")
    for n in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "ghost"), (1, "123", "ghost"), (2, "abc", None)]
    return train_language_model(
        make_documents_df(spark, LABELLED_ROWS + invalid_rows, clashing=True), steps=60
    )


def test_gradients_match_finite_differences():
    network = ByteCnn(3, filters=4)
    rng = np.random.default_rng(0)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(257, size=(5, 12))
    labels = rng.integers(3, size=5)
    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-4 * rng.normal(size=gradient.shape)
        losses = []
        for delta in (step, -2 * step):
            network.weights[name] += delta
            losses.append(-network.log_probabilities(windows)[range(5), labels].mean())
        network.weights[name] += step
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir, corpus_rows):
    true_labels = {row[0]: row[2] for row in corpus_rows}
    result = predicted_languages(spark, corpus_dir).collect()
    assert sorted(r.doc_id for r in result) == sorted(true_labels)
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in result
    )
    assert all(0 <= r.score <= 1 for r in result)
    assert (
        np.mean([r.lang_pred == true_labels[r.doc_id] for r in result if r.held_out])
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    mostly_south_text = (
        f"{generate_text(1, 2000, NORTH)} {generate_text(2, 150_000, SOUTH)}"
    )
    north_text = generate_text(99, 20, NORTH)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (None, north_text),
        (4, north_text),
        (4, north_text),
        (5, mostly_south_text),
    ]
    result = identify_languages(
        make_documents_df(spark, rows, clashing=True), model
    ).collect()
    assert model.languages == ("north", "south")
    expected = [*[("und", 0)] * 3, *[("north", 1)] * 3, ("south", 1)]
    assert_rows_equal(
        [(r.doc_id, r.lang_pred, round(r.score)) for r in result],
        [(doc_id, *prediction) for (doc_id, _), prediction in zip(rows, expected)],
    )


def test_model_depends_only_on_texts_and_languages(spark):
    renumbered_rows = [
        (-n, text, lang, "other") for n, text, lang in reversed(LABELLED_ROWS)
    ]
    original_weights, renumbered_weights = (
        train_language_model(
            make_documents_df(spark, rows), max_documents=20, steps=3
        ).network.weights
        for rows in (LABELLED_ROWS, renumbered_rows)
    )
    assert all(
        np.array_equal(original_weights[name], renumbered_weights[name])
        for name in original_weights
    )


def test_handles_empty_training_and_inference_input(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).collect()
        == []
    )
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained_model),
        [(1, "und", 0.0)],
    )
