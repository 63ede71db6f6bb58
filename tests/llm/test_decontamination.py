"""Tests for decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import re

import pytest

from duebook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from duebook.llm.queries import benchmark_overlap, get_reference_sql
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    assign_ids,
    generate_text,
)

QUESTION = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} more"),
    (9, "Three short words"),
    (2, "Élan"),
    (3, generate_text(2, 7)),
    (4, generate_text(3, 14, vocabulary=2)),
    (None, generate_text(4, 12)),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    QUESTION.upper().replace(" ", "_,\n"),
    apply_random_edits(QUESTION, 1, 2),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:18]),
    "three short",
    "words élan, THREE-short.words Élan",
    f"{generate_text(2, 7)} {generate_text(2, 6)} {generate_text(4, 10)}",
    generate_text(5, 900, vocabulary=2),
    f"{generate_text(6, 5_000)} {QUESTION}",
]
ROWS = [
    *assign_ids(TEXTS),
    (None, QUESTION),
    (None, "clean"),
    (5, TEXTS[5]),
    (5, "clean"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngrams(words, size):
    return [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def compute_expected_overlap(text, containment_percent):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        for item_window in build_ngrams(tokenize(item_text), 10):
            item_ngrams, item_words = build_ngrams(item_window, 5), set(item_window)
            for start in range(len(words) - len(item_window) + 1):
                doc_window = words[start : start + len(item_window)]
                if item_words.isdisjoint(doc_window):
                    continue
                if 100 * sum(
                    a == b for a, b in zip(build_ngrams(doc_window, 5), item_ngrams)
                ) >= containment_percent * len(item_ngrams):
                    hit_positions |= set(range(start, start + len(item_window)))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        bool(hit_positions),
    )


@pytest.fixture
def items_of(docs_of):
    return lambda rows: docs_of(rows, "window").withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(containment_percent=50),
        MatchConfig(max_filter_bytes=8),
    ],
)
def test_hits_match_sliding_window_reference(docs_of, items_of, matching):
    result_df = find_contamination(
        docs_of(ROWS, "n_hit", "row_key"), items_of(BENCHMARK_ITEMS), matching
    )
    expected = [
        (doc_id, *compute_expected_overlap(text, matching.containment_percent))
        for doc_id, text in ROWS
    ]
    assert_same_rows(result_df.drop("hit_spans"), expected)


def test_only_contaminated_rows_are_dropped(docs_of, items_of):
    clean_df = drop_contaminated(docs_of(ROWS, "row_key"), items_of(BENCHMARK_ITEMS))
    assert_same_rows(
        clean_df,
        [(*row, "own") for row in ROWS if not compute_expected_overlap(row[1], 100)[3]],
    )


def test_handles_empty_documents_or_benchmark(docs_of, items_of):
    assert find_contamination(docs_of([]), items_of(BENCHMARK_ITEMS)).collect() == []
    result_df = find_contamination(docs_of([(1, QUESTION)]), items_of([]))
    assert collect_sorted_rows(result_df) == [(1, 30, [], 0, [], False)]


def test_query_matches_reference_sql(spark, supplied, supplied_sql):
    expected = supplied_sql(get_reference_sql("benchmark_overlap"))
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, supplied), expected)
