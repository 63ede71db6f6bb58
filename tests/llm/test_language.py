"""Tests for language identification using exhaustive segmentation and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.language import (
    build_trie,
    identify_languages,
    train_language_model,
    word_likelihoods,
)
from duebook.llm.queries import language_predictions
from tests.comparing import assert_same_rows, collect_sorted_rows

PIECES = [b" a", b"ab", b"ba", b" aba", b"bab", b"aaaa", "é".encode(), b"a b"]
VOCABULARY = sorted({*PIECES[:-1], *(bytes([byte]) for byte in range(256))})
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_algorithm_matches_exhaustive_segmentation():
    trie, vocab_size = build_trie(PIECES)
    probabilities = np.random.default_rng(0).random((vocab_size, 3))
    words = ["a", "b", "ababab", "aaaaaaa", "béab", "z"]
    log_likelihoods = word_likelihoods(
        trie, np.log(probabilities), pa.array(words)
    ).to_pylist()
    for word, scores in zip(words, log_likelihoods, strict=True):
        segmentations = enumerate_segmentations(f" {word}".encode())
        assert np.exp(scores) == pytest.approx(
            sum(probabilities[ids].prod(axis=0) for ids in segmentations)
        )


def test_training_step_weights_piece_counts_by_posterior(spark):
    labelled_df = spark.createDataFrame(
        [("Abab, abab", "x")], LABELLED_SCHEMA
    ).coalesce(1)
    model = train_language_model(
        labelled_df, PIECES, docs_per_language=None, iterations=1
    )
    segmentations = list(enumerate_segmentations(b" abab"))
    weights = np.array([float(len(VOCABULARY)) ** -len(ids) for ids in segmentations])
    counts = np.full(len(VOCABULARY), 0.01)
    for ids, posterior in zip(segmentations, weights / weights.sum()):
        np.add.at(counts, ids, 2 * posterior)
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(counts / counts.sum())


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, docs_of):
    examples = [("aba bab", "x"), ("zzy yzz", "y"), (None, "n"), ("aba", None)]
    model = train_language_model(
        spark.createDataFrame(examples, LABELLED_SCHEMA).coalesce(1), PIECES
    )
    cases = [(None, "und"), ("", "und"), ("12 … 😀", "und"), ("ABA", "x"), ("ABA", "x")]
    cases += [("zy" * 10_000, "y"), ("aba " * 20_000 + "zzy " * 200_000, "y")]
    result_df = identify_languages(
        docs_of([(None, text) for text, _ in cases], "score", "lang"), model
    )
    assert_same_rows(
        result_df.selectExpr(
            "text",
            "lang_pred",
            "IF(lang_pred = 'und', score = 0, score BETWEEN .9 AND 1)",
        ),
        [(*case, True) for case in cases],
    )
    assert identify_languages(docs_of([]), model).collect() == []


def test_falls_back_to_first_language_or_undetermined_without_training_words(
    spark, docs_of
):
    docs_df = docs_of([(1, "abc")])
    for examples, expected in (([], ("und", 0)), ([("", "y"), ("1", "x")], ("x", 0.5))):
        labelled_df = spark.createDataFrame(examples, LABELLED_SCHEMA).coalesce(1)
        model = train_language_model(labelled_df, PIECES, iterations=1)
        assert collect_sorted_rows(
            identify_languages(docs_df, model), "lang_pred", "score"
        ) == [expected]


def test_held_out_accuracy_meets_threshold(spark, supplied, supplied_sql):
    labels = dict(supplied_sql("SELECT doc_id, lang FROM documents"))
    predictions = language_predictions(spark, supplied).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 6
    assert np.mean(is_correct) >= 0.95
