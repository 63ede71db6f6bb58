"""Tests for secret scanning against Python regexes and entropy recomputed for each window.

All passwords, keys and tokens here are fake test values that grant no access.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from duebook.llm.queries import secret_findings
from duebook.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    Scanner,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assign_ids,
    get_physical_plan,
    uses_python_udf,
)

ASSIGNMENT_PATTERN = (
    r"(?ia)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_KINDS = ["assign", "access", "hex", "entropy"]
RANDOM_KEY = "q8Zr3Lk0Xw7Tn2Vb5Mh9Jd4Pc6Gy1Fs"


def compute_max_entropy(text, width):
    window_counts = (
        Counter(text[start : start + width]).values()
        for start in range(len(text) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in counts)
        for counts in window_counts
    )


def find_expected_secrets(text):
    text, spans = text or "", set()
    for kind_index, (regex, group, min_length) in enumerate(
        [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    ):
        spans |= {
            (m.start(), kind_index, m.end())
            for m in re.finditer(regex, text)
            if len(m[group]) >= min_length
        }
    for char_class in CHARACTER_CLASSES:
        for candidate in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            is_allow_listed = any(
                re.search(regex, candidate[0]) for regex in ALLOW_LIST
            )
            if (
                not is_allow_listed
                and compute_max_entropy(candidate[0], char_class.window)
                >= char_class.min_bits
            ):
                spans.add((candidate.start(), 3, candidate.end()))
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def build_expected_redaction(text):
    secret_positions = {
        pos
        for _, start, end in find_expected_secrets(text)
        for pos in range(start, end)
    }
    parts = (
        (
            c
            if pos not in secret_positions
            else "" if pos - 1 in secret_positions else "[REDACTED]"
        )
        for pos, c in enumerate(text or "")
    )
    return text and "".join(parts)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    parts = [
        "Token",
        "api_key",
        "toKen",
        "PASSWD",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "\ufeff",
        "abc",
    ]
    parts += [
        "AKIA",
        "Q7W2E9R4",
        "3fa9c0d17be4",
        RANDOM_KEY[:16],
        RANDOM_KEY[16:],
        "secret=",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)
    ]
    return [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "é secret=abcdef " * 5_000,
    ]


def test_spans_match_reference_search(docs_of, texts):
    rows = [*assign_ids(texts), (None, texts[0]), (1, texts[1])]
    scanned_rows = scan_secrets(docs_of(rows, "secret_spans", "input")).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert list(map(tuple, row.secret_spans)) == find_expected_secrets(row.text)
    assert {span.kind for row in scanned_rows for span in row.secret_spans} == set(
        SECRET_KINDS
    )


def test_redaction_replaces_exactly_the_detected_spans(docs_of, texts):
    redacted_df = redact_secrets(docs_of(assign_ids(texts), "a.b"))
    assert_same_rows(
        redacted_df,
        [
            (doc_id, build_expected_redaction(text), "own")
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("of", CHARACTER_CLASSES)
def test_incremental_entropy_matches_full_recomputation(docs_of, of):
    rng = random.Random(5)
    samples = [
        "".join(rng.choices(of.alphabet[:n], k=of.window + n % 7 * 9))
        for n in range(1, 60)
    ]
    entropy_df = docs_of(assign_ids(samples)).select(
        "doc_id", max_window_entropy(col("text"), of).alias("bits")
    )
    assert [bits for _, bits in collect_sorted_rows(entropy_df)] == pytest.approx(
        [compute_max_entropy(sample, of.window) for sample in samples], abs=1e-7
    )


def test_allow_list_suppresses_false_positives_but_not_keys(docs_of):
    false_positives = [
        "src/main/QuickBrownFoxJumpsOverTheLazyDog",
        "abcdefghijklmnopqrstuvwxyz0X1y2Z",
    ]
    docs_df = docs_of(
        assign_ids(
            [*false_positives, "z" * 300 + RANDOM_KEY + "z" * 300, "token=EXAMPLE"]
        )
    )

    def count_spans(scanner):
        return [
            len(spans)
            for _, spans in collect_sorted_rows(
                scan_secrets(docs_df, scanner), "doc_id", "secret_spans"
            )
        ]

    assert count_spans(Scanner()) == [0, 0, 1, 1]
    assert count_spans(Scanner(allow_list=())) == [1, 1, 1, 1]


def test_handles_empty_input(docs_of):
    assert (
        scan_secrets(docs_of([])).collect()
        == redact_secrets(docs_of([])).collect()
        == []
    )


def test_query_matches_reference_without_udf_or_shuffle(spark, supplied, supplied_sql):
    result_df = secret_findings(spark, supplied)
    assert not uses_python_udf(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    expected = [
        (
            doc_id,
            ",".join(":".join(map(str, span)) for span in find_expected_secrets(text)),
        )
        for doc_id, text in supplied_sql("SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(result_df.select("doc_id", "spans"), expected)
