"""Tests for quality rules against a naive suffix sort and brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.quality import drop_low_quality, evaluate_quality, suffix_array
from duebook.llm.queries import get_reference_sql, quality_verdicts
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assign_ids,
    get_physical_plan,
    generate_text,
    split_on_whitespace,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(len(words[pos]) for pos in repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    order, lcp = suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in order] == suffixes
    assert list(lcp) == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_metrics_match_brute_force_reference(docs_of):
    texts = [generate_text(seed, 20 * seed, vocabulary=2) for seed in range(12)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a #b\n \na #b\n \na #b\r\n",
        "é " * 300_000,
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    rows = [*assign_ids(texts), (None, texts[5]), (3, texts[3])]
    result_df = evaluate_quality(docs_of(rows, "N_WORDS", "kept", "input"))
    expected = [
        (doc_id, *compute_expected_metrics(text), "own") for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select(*METRIC_COLUMNS, "repeat_chars", "input"), expected
    )


def test_each_rule_rejects_just_past_its_threshold(docs_of):
    def repeat_with_filler(passage, num_filler_words):
        return f"{passage} {generate_text(7, num_filler_words)} {passage}"

    long_words = " ".join(letter * 40 for letter in "abcdefgh")
    filler_at_threshold = " ".join(f"{n:040d}" for n in range(64))
    cases = [
        (generate_text(1, 19), 0, "too_short"),
        (generate_text(1, 20), 0, None),
        (repeat_with_filler(generate_text(2, 15), 69), 15, "repeated_words"),
        (repeat_with_filler(" ".join("abcdefghijklmno"), 70), 15, None),
        (
            f"{long_words} {filler_at_threshold[1:]} {long_words}",
            8,
            "repeated_characters",
        ),
        (f"{long_words} {filler_at_threshold} {long_words}", 8, None),
        (repeat_with_filler(generate_text(3, 201), 2000), 201, "long_repeat"),
        (repeat_with_filler(generate_text(3, 200), 2000), 200, None),
    ]
    docs_df = docs_of(assign_ids(text for text, _, _ in cases), "kept", "row", "a.b")
    actual = collect_sorted_rows(
        evaluate_quality(docs_df), "doc_id", "longest_repeat", "reject_reason"
    )
    assert actual == [
        (doc_id, longest, reason) for doc_id, (_, longest, reason) in enumerate(cases)
    ]
    filtered_df = drop_low_quality(docs_df)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [
        (doc_id, cases[doc_id][0], "own", "own", "own") for doc_id in (1, 3, 5, 7)
    ]


def test_handles_empty_input_and_null_text(docs_of):
    assert evaluate_quality(docs_of([])).collect() == []
    assert collect_sorted_rows(
        evaluate_quality(docs_of([(1, None)])), "n_words", "kept"
    ) == [(0, False)]


def test_query_matches_reference_sql(spark, supplied, supplied_sql):
    result_df = quality_verdicts(spark, supplied).select(*METRIC_COLUMNS, "base_failed")
    assert_same_rows(result_df, supplied_sql(get_reference_sql("quality_measures")))
