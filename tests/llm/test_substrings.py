"""Tests for the column-wise BWT and substring deduplication against brute-force references."""

from __future__ import annotations

import io
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from duebook.llm.batches import to_raw_bytes
from duebook.llm.bwt import START, sorted_suffixes
from duebook.llm.substrings import remove_repeated_substrings
from duebook.llm.tables import read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_ids,
    generate_text,
)


def assert_matches_window_reference(docs_df, window, **options):
    result_df = remove_repeated_substrings(docs_df, window, **options)
    rows = result_df.withColumn("tie", xxhash64("text")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        docs_df.select("doc_id", "text").collect()
    )
    seen_windows, removal_masks = set(), {}
    for row in sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id or 0, row.tie)
    ):
        data = (row.text or "").encode()
        if (row.doc_id, row.text) not in removal_masks:
            mask = removal_masks[row.doc_id, row.text] = np.zeros(len(data), bool)
            for start in range(len(data) - window + 1):
                if data[start : start + window] in seen_windows:
                    mask[start : start + window] = True
                seen_windows.add(data[start : start + window])
        mask = removal_masks[row.doc_id, row.text]
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        assert [
            boundary for span in row.removed_spans for boundary in span
        ] == boundaries.tolist()
        assert row.kept_bytes == np.frombuffer(data, np.uint8)[~mask].tobytes()
    return rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes), max_size=6),
    st.integers(1, 20),
)
def test_column_wise_bwt_matches_naive_suffix_sort(strings, block_size):
    expected = sorted(
        (s[start:], i, start)
        for i, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    actual = [
        row
        for block in sorted_suffixes(
            *to_raw_bytes(pa.array(strings, pa.binary())), io.BytesIO, block_size
        )
        for row in zip(block.string, block.offset, block.bwt, block.lcp)
    ]
    assert actual == [
        (
            i,
            start,
            strings[i][start - 1] if start else START,
            len(commonprefix([previous[0], suffix])),
        )
        for previous, (suffix, i, start) in zip([(b"",), *expected], expected)
    ]


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(docs_of):
    original = generate_text(1, 400)
    passage = generate_text(2, 30)
    texts = [
        original,
        original,
        *(apply_random_edits(original, seed, 5) for seed in range(6)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(10 + n, n)} é{passage}é {generate_text(30 + n, 20)} {passage}"
        for n in range(8)
    ]
    texts += [
        original[:99],
        original[:100],
        original[50:110],
        original[110:190],
        "😀" * 80,
    ]
    texts += ["a" * 70_000, "abc" * 200, generate_text(3, 25_000) + original]
    rows = [
        *assign_ids(texts, -3),
        (None, original),
        (None, generate_text(4, 40)),
        (None, generate_text(4, 50)),
    ]
    rows += [
        (100, generate_text(5, 40)),
        (100, generate_text(5, 40)),
        (101, generate_text(6, 40)),
        (101, generate_text(6, 60)),
    ]
    random.Random(0).shuffle(rows)
    result_rows = assert_matches_window_reference(
        docs_of(rows, "doc", "fresh", "kept_bytes"), 100
    )
    assert {(row.doc, row.fresh) for row in result_rows} == {("own", "own")}


def test_skewed_anchors_are_split_without_losing_matches(docs_of):
    rng = random.Random(1)

    def generate_noise(length):
        return "".join(rng.choices("ab", k=length))

    texts = [
        f"{generate_noise(30)}all rights are reserved here{generate_noise(30)}"
        for _ in range(60)
    ]
    assert_matches_window_reference(
        docs_of(assign_ids(texts)), 32, collection_fragments=12
    )


@pytest.mark.parametrize("window", [8, 14])
def test_anchor_ids_do_not_conflate_distinct_windows(docs_of, window):
    rng = random.Random(2)
    texts = ["".join(rng.choices("\x00\x01a", [6, 6, 1], k=900)) for _ in range(4)]
    assert_matches_window_reference(docs_of(assign_ids(texts)), window)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(docs_of, rows):
    assert_matches_window_reference(docs_of(rows), 100)


def test_matches_reference_on_supplied_documents(spark, supplied):
    rows = assert_matches_window_reference(
        read_corpus_table(spark, supplied, "documents"), 100
    )
    assert any(row.removed_spans for row in rows)
