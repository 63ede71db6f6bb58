"""Benchmark decontamination using a set-similarity join with prefix filtering.

Each benchmark item is split into sliding windows of words, and each window is represented as a set
of (shingle, offset) pairs. A document span *contains* a window if enough of those shingles match at
the same offsets. If up to ``k`` shingles may differ, every matching span must include one of the
window's ``k + 1`` rarest shingles, its *prefix* (Chaudhuri et al., 2006; Xiao et al., 2008).
Shingles are therefore ranked by corpus frequency and only prefixes are joined. Position and length
filters prune candidates that cannot fit the window, and the rest are verified on the actual words.

The corpus is scanned once and never shuffled. A size-capped Bloom filter limits the scan output to
passages around benchmark shingles. An undersized filter lets more passages through but does not
change the result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from duebook.llm.batches import (
    sizes_to_offsets,
    make_list_array,
    group_into_lists,
    chunked_text_udf,
    concat_ranges,
    make_struct_array,
    union_spans,
)
from duebook.llm.columns import (
    total_span_length,
    expand_struct,
    let,
    merge_spans,
    nest_input,
    row_key,
    span,
    unnest_input,
)
from duebook.llm.words import (
    LOWERCASE_ALPHANUMERICS_TABLE,
    chain,
    shingle_hashes,
    split_words,
)
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCAN_SCHEMA = "n_words long, passages array<struct<start: long, words: array<string>>>"
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window matches when at least ``containment_percent`` of its shingles do; 100 requires an exact
    match. An item shorter than ``window_words`` is treated as a single window, and a window shorter
    than ``shingle_words`` as a single shingle. Only the Bloom filter is collected and broadcast,
    and its size is capped at ``max_filter_bytes``.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment_percent: int = 100
    max_filter_bytes: int = 32 * 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search the full ``text`` of ``docs`` for windows from ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_words``, ``hit_spans`` (the word ranges
    covered by matched windows), their total length ``n_hit``, the sorted matching ``item_ids``, and
    a ``contaminated`` flag.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null
    text has no words, and an item without words produces no windows. Rows with a null or duplicate
    ``doc_id`` are evaluated independently on their own text. Item ids are deduplicated; an item
    with a null id contributes to the spans but is omitted from ``item_ids``. Other columns are
    ignored.
    """
    scanned, windows, hits = _find_window_hits(docs, benchmark, matching)
    spans = hits.groupBy("row_key").agg(
        merge_spans(sort_array(collect_set("hit"))).alias("spans")
    )
    matched_items = (
        hits.select("row_key", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("row_key")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    hit_spans = coalesce("spans", array())
    return lookup_join(
        scanned, spans.join(matched_items, "row_key"), ["row_key"]
    ).select(
        "doc_id",
        "n_words",
        hit_spans.alias("hit_spans"),
        total_span_length(hit_spans).alias("n_hit"),
        coalesce("items", array()).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    contaminated_keys = materialize(
        _find_window_hits(docs, benchmark, matching)[2].select("row_key").distinct()
    )
    return unnest_input(
        nest_input(docs, row_key=row_key()).join(
            contaminated_keys, "row_key", "left_anti"
        )
    )


def _find_window_hits(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the scanned documents, the benchmark windows, and the ``hit`` span of every match."""
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    item_words = regexp_extract_all(lowercase_text, lit(_WORD), 0)
    item_windows = let(
        item_words, lambda words: _word_ngrams(words, matching.window_words)
    )
    windows = benchmark.select("item_id", explode(item_windows).alias("window"))
    windows = windows.where("window != ''")
    window_shingles = let(
        split("window", " "), lambda words: _word_ngrams(words, matching.shingle_words)
    )
    benchmark_shingles = materialize(
        windows.select("window")
        .distinct()
        .withColumn("shingles", window_shingles)
        .select("*", posexplode_outer("shingles").alias("offset", "shingle"))
        .withColumn("width", size(split("shingle", " ")))
    )
    num_shingles, widths = benchmark_shingles.agg(
        count("*"), collect_set("width")
    ).first()
    widths = widths or [matching.shingle_words]
    bloom = _build_bloom_filter(
        benchmark_shingles, max(min(num_shingles, matching.max_filter_bytes // 8), 1)
    )
    scan_udf = chunked_text_udf(
        partial(
            _extract_candidate_passages, bloom=bloom, widths=widths, matching=matching
        ),
        _SCAN_SCHEMA,
    )
    scanned = materialize(
        docs.select(
            "doc_id", row_key().alias("row_key"), expand_struct(scan_udf("text"))
        )
    )

    occurrences = _shingle_occurrences(scanned, widths, matching)
    candidates = occurrences.join(
        _build_prefix_filter(benchmark_shingles, occurrences, matching), "shingle"
    )
    return scanned, windows, materialize(_verify_candidates(candidates, matching))


def _word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. Fewer than ``n`` words are joined into a single entry."""
    starts = sequence(lit(1), greatest(size(words) - n + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(words, start, n), " "))


def _margin(width: int, matching: MatchConfig) -> int:
    """Return the maximum number of words a window can extend past one of its shingles."""
    return (
        max(matching.window_words - width, 0) if width == matching.shingle_words else 0
    )


def _shingle_occurrences(
    scanned: DataFrame, widths: list[int], matching: MatchConfig
) -> DataFrame:
    """Explode passages into one row per ``shingle`` occurrence, with its ``position`` and context.

    ``around`` holds the shingle and its surrounding words; ``before`` is its offset in that array.
    """
    words = col("words")

    def build_occurrence(index: Column, width: int) -> Column:
        margin = _margin(width, matching)
        num_before = least(index, lit(margin))
        occurrence = struct(
            array_join(F.slice(words, index + 1, width), " ").alias("shingle"),
            (col("start") + index).alias("position"),
            num_before.alias("before"),
            F.slice(words, index + 1 - num_before, num_before + width + margin).alias(
                "around"
            ),
        )
        return when(index + width <= size(words), occurrence)

    occurrences = transform(
        words,
        lambda _, index: array(*(build_occurrence(index, width) for width in widths)),
    )
    passages = scanned.select("row_key", inline("passages"))
    return passages.select("row_key", inline(flatten(occurrences))).where(
        "shingle IS NOT NULL"
    )


def _build_prefix_filter(
    benchmark_shingles: DataFrame, occurrences: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each window's prefix and the minimum shingle overlap required for a match.

    The prefix is the window's rarest shingles; every match contains at least one of them.
    """
    shingle_counts = occurrences.groupBy("shingle").agg(count("*").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    min_overlap = ceil(size("shingles") * matching.containment_percent / 100)
    return materialize(
        lookup_join(benchmark_shingles, shingle_counts, ["shingle"])
        .withColumns({"rank": row_number().over(by_frequency), "needed": min_overlap})
        .where("rank <= size(shingles) - needed + 1 AND uses IS NOT NULL")
        .select("window", "shingle", "offset", "needed")
    )


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    benchmark_words = split("window", " ")
    context_offset = col("before") - col("offset")
    length = size(benchmark_words)
    in_bounds = (context_offset >= 0) & (context_offset + length <= size("around"))
    doc_words = F.slice("around", context_offset + 1, length)
    shingle_arrays = (
        _word_ngrams(words, matching.shingle_words)
        for words in (doc_words, benchmark_words)
    )
    overlap = size(
        F.filter(
            zip_with(*shingle_arrays, lambda a, b: a == b), lambda is_equal: is_equal
        )
    )
    is_match = when(
        in_bounds, (doc_words == benchmark_words) | (overlap >= col("needed"))
    )
    start = col("position") - col("offset")
    hit = span(start, start + length).alias("hit")
    return candidates.where(is_match).select("row_key", "window", hit)


def _build_bloom_filter(benchmark_shingles: DataFrame, cells: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of ``cells`` 64-bit blocks.

    Each shingle sets a few bits within a single block.
    """
    entries_udf = chunked_text_udf(
        partial(_bloom_entries, cells=cells), "cell long, bits long"
    )
    nonzero_cells = (
        benchmark_shingles.select(expand_struct(entries_udf("shingle")))
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(cells, np.int64)
    bloom[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return benchmark_shingles.sparkSession.sparkContext.broadcast(bloom)


def _cell_and_bits(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros_like(hashes)
    for i in range(_BITS_PER_SHINGLE):
        bits |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * cells >> 32).view(np.int64), bits.view(np.int64)


def _bloom_entries(shingles: pa.Array, cells: int) -> pa.Array:
    words = split_words(shingles)
    word_hashes = words.hashes()
    starts = words.bounds[:-1]
    widths = np.diff(words.bounds)
    hashes = word_hashes[starts]
    for offset in range(1, widths.max(initial=0)):
        has_word = widths > offset
        hashes[has_word] = chain(
            hashes[has_word], word_hashes[starts[has_word] + offset]
        )
    cell, bits = _cell_and_bits(hashes, cells)
    return make_struct_array(cell=cell, bits=bits)


def _extract_candidate_passages(
    texts: pa.Array, bloom: Broadcast, widths: list[int], matching: MatchConfig
) -> pa.Array:
    """Return each text's word count and the passages a window could cover around Bloom filter hits."""
    words = split_words(texts, LOWERCASE_ALPHANUMERICS_TABLE)
    hashes, candidate_spans = words.hashes(), []
    for width in widths:
        cell, bits = _cell_and_bits(shingle_hashes(hashes, width), len(bloom.value))
        positions = np.flatnonzero(bloom.value.take(cell) & bits == bits)
        text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        text_start = words.bounds[text_idx]
        text_end = words.bounds[text_idx + 1]
        margin = _margin(width, matching)
        spans = [
            text_idx,
            np.maximum(positions - margin, text_start),
            np.minimum(positions + width + margin, text_end),
        ]
        candidate_spans.append(np.stack(spans)[:, positions + width <= text_end])
    spans = np.hstack(candidate_spans)
    text_idx, starts, ends = union_spans(*spans[:, np.argsort(spans[1])])
    passage_words = words.vocabulary.take(
        words.ids[concat_ranges(starts, ends - starts)]
    ).cast(pa.string())
    passages = make_struct_array(
        start=starts - words.bounds[text_idx],
        words=make_list_array(sizes_to_offsets(ends - starts), passage_words),
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        passages=group_into_lists(text_idx, len(texts), passages),
    )
