"""Tests for near-duplicate grouping against all-pairs Jaccard similarity of shingle sets."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.minmax import SimilarityConfig
from duebook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from duebook.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    assign_ids,
    generate_text,
    split_on_whitespace,
)


def shingles(text):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def groups(rows, threshold_percent):
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            member_id
            for (member_id, _), label in zip(rows, labels)
            if label == labels[i]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[i]), min_id, doc_id == min_id


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    texts = [generate_text(1, 300), apply_random_edits(generate_text(1, 300), 1, 12)]
    a, b = map(shingles, texts)
    matches = []
    for config in (SimilarityConfig(seed=seed) for seed in range(30)):
        signatures = config.signatures(config.shingle_sets(pa.array(texts)))
        matches.append((signatures[:, 0] == signatures[:, 1]).reshape(2, -1))
    assert np.mean(matches, axis=(0, 2)) == pytest.approx(
        len(a & b) / len(a | b), abs=0.025
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(docs_of):
    chain = [generate_text(2, 200)]
    for seed in range(8):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [
        generate_text(1, 104),
        generate_text(1, 89),
        generate_text(3, 104),
        generate_text(3, 88),
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["A b", "a\tB", "b a", "é", "É", "x " * 9, "x " * 5, "x " * 4]
    texts += [
        generate_text(4, 200_000),
        apply_random_edits(generate_text(4, 200_000), 1, 100),
    ]
    rows = [
        *assign_ids(texts, -2),
        (None, chain[3]),
        (None, generate_text(5, 50)),
        (0, generate_text(6, 50)),
        (-2, texts[0]),
    ]
    result_df = find_near_duplicates(
        docs_of(rows, "kept", "node", "row_key"), SimilarityConfig(85)
    )
    assert_same_rows(result_df, groups(rows, 85))


def test_oversized_buckets_preserve_all_matches(docs_of):
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 150)
    texts = [apply_random_edits(original, seed, 1 + seed % 4) for seed in range(90)]
    texts += [f"{boilerplate} {generate_text(100 + n, 35)}" for n in range(60)]
    # These texts only share buckets with the whole cluster, and each matches only its neighbours.
    texts += [
        " ".join(generate_text(3, 260).split()[n * 8 : n * 8 + 130]) for n in range(16)
    ]
    rows = assign_ids(texts)
    result_df = find_near_duplicates(
        docs_of(rows), SimilarityConfig(85, band_rows=2), block_nodes=6
    )
    assert_same_rows(result_df, groups(rows, 85))


def test_keeps_exactly_one_row_per_group(docs_of):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (5, other),
        (None, other),
    ]
    deduplicated_df = drop_near_duplicates(
        docs_of([*rows, (7, None), (8, None)], "row_key")
    )
    assert_same_rows(
        deduplicated_df,
        [(*row, "own") for row in (rows[1], rows[3], (7, None), (8, None))],
    )


def test_handles_empty_input(docs_of):
    assert find_near_duplicates(docs_of([])).collect() == []


def test_matches_reference_on_supplied_documents(spark, supplied, supplied_sql):
    rows = supplied_sql("SELECT doc_id, text FROM documents")
    assert_same_rows(near_duplicate_groups(spark, supplied), groups(rows, 85))
