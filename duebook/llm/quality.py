"""Quality filters that reject documents that are too short or too repetitive.

Repetition is measured with a word-level suffix array of each document. Suffixes that share a prefix
are adjacent and form a longest-common-prefix (LCP) interval. The depth of the innermost interval
containing a suffix is the length of the longest repeat starting there. Repeats that also cannot be
extended to the left are maximal, and the union of their spans is the repeated text.

Documents are evaluated independently during the scan, so there is no shuffle or key skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    regexp_count,
    split,
    struct,
    when,
)

from duebook.llm.batches import (
    sizes_to_offsets,
    group_into_lists,
    chunked_text_udf,
    offsets_to_parent_indices,
    run_start_mask,
    make_struct_array,
    union_spans,
)
from duebook.llm.columns import let, empty_if_null, with_struct_fields
from duebook.llm.words import split_words

_SYMBOL = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPETITION_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,"
    " repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is a recurring run of at least ``min_repeat_words`` words."""

    min_words: int = 20
    min_repeat_words: int = 8
    max_repeat_word_percent: int = 30
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 200

    def first_broken(self) -> Column:
        """Return the name of the first rule that a document's metrics violate, or null."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        return (
            when(n_words < self.min_words, "too_short")
            .when(
                100 * col("n_repeat_words") > self.max_repeat_word_percent * n_words,
                "repeated_words",
            )
            .when(
                100 * col("repeat_chars") > self.max_repeat_char_percent * word_chars,
                "repeated_characters",
            )
            .when(col("longest_repeat") > self.max_longest_repeat, "long_repeat")
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, a nullable ``reject_reason`` and a ``kept`` flag.

    Words are split on ASCII whitespace, and characters are code points. The metrics are:

    - ``n_words`` and ``word_chars``;
    - ``repeat_spans``, the word positions covered by repeats, including first occurrences, and
      their total sizes ``n_repeat_words`` and ``repeat_chars``;
    - ``longest_repeat``, in words, with no minimum length;
    - ``n_symbols``, characters typical of markup and spam, and ``n_dup_lines``, non-blank lines
      that duplicate an earlier line. These two are reported only for the caller's own filters.

    Null text has no words and is rejected. Duplicate rows get the same result. A text of n words
    takes O(n log n) time and memory in the worst case, when it is one long repeat.
    """
    repetition_udf = chunked_text_udf(
        partial(_measure_repetition, min_words=rules.min_repeat_words),
        _REPETITION_SCHEMA,
    )
    text = empty_if_null("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    n_dup_lines = let(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr)))
    return with_struct_fields(docs, repetition_udf("text")).withColumns(
        {
            "n_symbols": regexp_count(text, lit(_SYMBOL)).cast("long"),
            "n_dup_lines": n_dup_lines.cast("long"),
            "reject_reason": rules.first_broken(),
            "kept": rules.first_broken().isNull(),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns."""
    evaluated_df = evaluate_quality(
        docs.select(struct("*").alias("row"), "text"), rules
    )
    return evaluated_df.where("kept").select("row.*")


def _measure_repetition(texts: pa.Array, min_words: int) -> pa.Array:
    words = split_words(texts)
    word_doc_idx = offsets_to_parent_indices(words.bounds)
    # Give each text a disjoint range of word ids so one suffix array covers the whole chunk.
    order, lcp = suffix_array(word_doc_idx * len(words.vocabulary) + words.ids)
    depth = np.empty_like(order)
    depth[order] = np.maximum(lcp, np.roll(lcp, -1))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, word_doc_idx, depth)

    repeat_starts = np.flatnonzero((depth >= min_words) & (np.roll(depth, 1) <= depth))
    span_doc_idx, starts, ends = union_spans(
        word_doc_idx[repeat_starts], repeat_starts, repeat_starts + depth[repeat_starts]
    )
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    doc_starts = words.bounds[span_doc_idx]

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(span_doc_idx, values, len(texts)).astype(np.int64)

    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(char_offsets[words.bounds]),
        n_repeat_words=sum_by_document(ends - starts),
        repeat_chars=sum_by_document(char_offsets[ends] - char_offsets[starts]),
        longest_repeat=longest_repeat,
        repeat_spans=group_into_lists(
            span_doc_idx,
            len(texts),
            make_struct_array(start=starts - doc_starts, end=ends - doc_starts),
        ),
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, on twice as many
    symbols. LCP lengths are then recovered from the per-pass ranks, most significant bit first.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.full(size + 1, -1, np.int32)
    positions = np.arange(size)
    keys = symbols
    passes = []
    while len(positions):
        sort_idx = np.argsort(keys)
        order[positions] = suffixes = order[positions[sort_idx]]
        is_run_start = run_start_mask(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(positions * is_run_start)
        width = 1 << len(passes)
        passes.append((width, rank.copy(), positions[~is_run_start].astype(np.int32)))
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * (size + 1) + rank[suffixes + width]

    lcp = np.zeros(size, np.int64)
    for width, ranks, positions in reversed(passes):
        prefix_len = lcp[positions]
        is_match = (
            ranks[order[positions] + prefix_len]
            == ranks[order[positions - 1] + prefix_len]
        )
        lcp[positions] = prefix_len + width * is_match
    return order, lcp
