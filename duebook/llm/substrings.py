"""Suffix-array deduplication: remove every long substring that occurs earlier in the corpus.

A *window* is a substring of ``window_bytes`` within one document. First occurrences are tracked in
the ``fresh`` column, and all bytes covered by other windows are removed. Equal windows are adjacent
in a suffix array, which :mod:`duebook.llm.bwt` builds column by column. That takes one pass per
symbol of the longest string, so it is run on short fragments in many independent collections:

1. Each window has an *anchor*, its minimizer (Roberts et al., 2004), which depends only on the
   window's bytes. Consecutive windows with the same anchor form a fragment. Only the anchors are
   shuffled; windows with a unique anchor are first occurrences.
2. The remaining fragments are extracted and deduplicated, keeping the earliest.
3. They are partitioned into collections by anchor, which co-locates equal windows. Fragments with a
   hot anchor are first split again using longer anchors, up to the window length.
4. A collection's fragments are split using anchors nearly as long as the window. Recurring anchors
   are dictionary-encoded, which leaves strings of about twenty symbols.
5. In their suffix array, the earliest window in each run of equal windows is the first occurrence.

Hashes only determine grouping. Windows are compared by their bytes, so the result is exact.
"""

from __future__ import annotations

import io
import math
import tempfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.batches import (
    sizes_to_offsets,
    from_raw_bytes,
    concat_ranges,
    to_raw_bytes,
    run_start_mask,
    union_spans,
)
from duebook.llm.bwt import sorted_suffixes
from duebook.llm.columns import (
    between,
    expand_struct,
    let,
    merge_spans,
    nest_input,
    empty_if_null,
    span,
    unnest_input,
)
from duebook.llm.steps import repartition_for_compute, releasing_shuffles
from duebook.llm.words import chain
from duebook.plans.frames import union_by_name
from duebook.plans.scratch import materialize, materialize_with_count, get_scratch_root
from duebook.sources.paths import SharedPath

_DOCUMENT_KEY = ["doc", "variant"]
_ANCHOR_SCHEMA = "doc long, variant long, start int, anchor long, windows int"
_FRAGMENT_SCHEMA = "doc long, variant long, start int, anchor long, bytes binary"
_RUN_SCHEMA = "doc long, variant long, start int, windows int"
_WORD_BYTES = 8
_MAX_WINDOW_BYTES = 4096
# Sized so that a position within a block fits in the low 16 bits of a 32-bit key.
_BLOCK_WINDOWS = 2**16 - _MAX_WINDOW_BYTES


def remove_repeated_substrings(
    docs: DataFrame, window_bytes: int = 100, collection_fragments: int = 8192
) -> DataFrame:
    """Remove all bytes of ``text`` covered by a ``window_bytes`` substring that occurs earlier.

    Earlier means a smaller integer ``doc_id``, or a smaller offset in the same document. Substrings
    are matched against the original input and never span documents. Adds ``removed_spans``, the
    maximal removed ranges as byte offsets, and ``kept_bytes``, the remainder. A removal can split a
    multi-byte character, so decode ``kept_bytes`` leniently.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash. A
    task holds about ``collection_fragments`` fragments, however often a text or passage recurs.
    """
    if not _WORD_BYTES <= window_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"a window must have {_WORD_BYTES} to {_MAX_WINDOW_BYTES} bytes"
        )
    text = empty_if_null("input.text").cast("binary")
    with releasing_shuffles(docs.sparkSession):
        keyed_df = _with_document_key(docs)
        texts_df = keyed_df.select(
            *_DOCUMENT_KEY, lit(0).alias("start"), text.alias("bytes")
        )
        unique_spans_df = materialize(
            _merge_adjacent_runs(_unique_anchor_runs(texts_df, window_bytes))
        )
        candidate_segments = transform(
            _extract_remaining_spans(col("bytes"), window_bytes),
            lambda byte_span: struct(
                byte_span["start"].alias("start"),
                _slice_span(col("bytes"), byte_span).alias("bytes"),
            ),
        )
        candidates_df = texts_df.join(unique_spans_df, _DOCUMENT_KEY, "left").select(
            *_DOCUMENT_KEY, inline(candidate_segments)
        )
        first_runs_df = _first_occurrence_runs(
            candidates_df, window_bytes, collection_fragments
        )
        unique_runs_df = unique_spans_df.select(
            *_DOCUMENT_KEY, inline("fresh")
        ).selectExpr(*_DOCUMENT_KEY, "start", "end - start AS windows")
        first_spans_df = materialize(
            _merge_adjacent_runs(unique_runs_df.unionByName(first_runs_df))
        )

    def build_result(text_bytes: Column, removed_spans: Column) -> Column:
        parts = transform(
            between(removed_spans, F.length(text_bytes)),
            lambda byte_span: _slice_span(text_bytes, byte_span),
        )
        kept_bytes = array_join(parts.cast("array<string>"), "").cast("binary")
        return struct(
            removed_spans.alias("removed_spans"), kept_bytes.alias("kept_bytes")
        )

    def deduplicate(text_bytes: Column) -> Column:
        return let(
            merge_spans(_extract_remaining_spans(text_bytes, window_bytes)),
            partial(build_result, text_bytes),
        )

    result_df = keyed_df.join(first_spans_df, _DOCUMENT_KEY, "left").select(
        "input", expand_struct(let(text, deduplicate))
    )
    return unnest_input(result_df, "removed_spans", "kept_bytes")


def _with_document_key(docs: DataFrame) -> DataFrame:
    """Key rows by ``doc`` and ``variant``, a text hash or, for unique ids, 0 (cheap to shuffle)."""
    keyed_df = nest_input(
        docs, doc=coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    )
    duplicate_ids_df = materialize(
        keyed_df.groupBy("doc").agg(count("*").alias("uses")).where("uses > 1")
    )
    variant = when(col("uses").isNull(), 0).otherwise(xxhash64("input.text"))
    return keyed_df.join(duplicate_ids_df, "doc", "left").select(
        "input", "doc", variant.alias("variant")
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted(
        {max(length, _WORD_BYTES) for length in (window // 3, window * 9 // 10, window)}
    )


def _slice_span(text_bytes: Column, byte_span: Column) -> Column:
    return text_bytes.substr(
        byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


def _extract_remaining_spans(text_bytes: Column, window: int) -> Column:
    """Return the byte span covered by each run of windows that are not in ``fresh``."""
    runs = between(coalesce("fresh", array()), F.length(text_bytes) - window + 1)
    return transform(
        F.filter(runs, lambda run: run["start"] < run["end"]),
        lambda run: span(run["start"], run["end"] + window - 1),
    )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge each document's disjoint window runs by dropping offsets that both end and start one."""
    starts = collect_list("start")
    ends = collect_list(col("start") + col("windows"))
    boundaries = (
        sort_array(array_except(a, b)) for a, b in ((starts, ends), (ends, starts))
    )
    # A task holds few runs per document, so map-side aggregation would not shrink the shuffle.
    by_document = runs_df.repartition(*_DOCUMENT_KEY).groupBy(*_DOCUMENT_KEY)
    return by_document.agg(zip_with(*boundaries, span).alias("fresh"))


def _unique_anchor_runs(texts_df: DataFrame, window: int) -> DataFrame:
    split_fn = partial(
        _split_into_fragments,
        window=window,
        anchor_bytes=_anchor_lengths(window)[0],
        with_bytes=False,
    )
    run_columns = [*_DOCUMENT_KEY, "start", "windows"]
    return (
        texts_df.mapInArrow(split_fn, _ANCHOR_SCHEMA)
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"), *(F.max(name).alias(name) for name in run_columns)
        )
        .where("uses = 1")
        .select(*run_columns)
    )


def _first_occurrence_runs(
    candidates_df: DataFrame, window: int, collection_fragments: int
) -> DataFrame:
    """Return the runs of windows that are first occurrences within ``candidates_df``."""
    fragment_dfs, total_fragments = [], 0
    for anchor_bytes in _anchor_lengths(window):
        split_fn = partial(
            _split_into_fragments,
            window=window,
            anchor_bytes=anchor_bytes,
            with_bytes=True,
        )
        fragments_df, n_fragments = materialize_with_count(
            candidates_df.mapInArrow(split_fn, _FRAGMENT_SCHEMA)
            .groupBy("anchor", "bytes")
            .agg(F.min(struct(*_DOCUMENT_KEY, "start")).alias("earliest"))
            .select("earliest.*", "anchor", "bytes")
        )
        total_fragments += n_fragments
        hot_anchors_df, n_hot_anchors = materialize_with_count(
            fragments_df.groupBy("anchor")
            .count()
            .where(col("count") > collection_fragments)
        )
        if not n_hot_anchors or anchor_bytes == window:
            fragment_dfs.append(fragments_df)
            break
        fragment_dfs.append(fragments_df.join(hot_anchors_df, "anchor", "left_anti"))
        candidates_df = repartition_for_compute(
            fragments_df.join(hot_anchors_df, "anchor", "left_semi"), "doc", "start"
        )

    n_collections = max(math.ceil(total_fragments / collection_fragments), 1)
    bucketed_df = union_by_name(fragment_dfs).withColumn(
        "collection", pmod(xxhash64("anchor"), n_collections)
    )
    file_factory = _spill_file_factory(candidates_df.sparkSession)
    return (
        repartition_for_compute(bucketed_df, "collection")
        .groupBy("collection")
        .applyInArrow(
            lambda collection: _first_occurrences_in_collection(
                collection, window, file_factory
            ),
            _RUN_SCHEMA,
        )
    )


def _spill_file_factory(spark: SparkSession) -> Callable[[], BinaryIO]:
    """Return a factory for anonymous temporary files in the shared scratch folder.

    The files are deleted even if their task is killed. Tasks cannot open files on unmounted
    storage, so there a collection's two files (a few MB each) fall back to in-memory buffers.
    """
    root = urlparse(str(SharedPath(spark, get_scratch_root(spark))))
    return (
        partial(tempfile.TemporaryFile, dir=root.path)
        if root.scheme == "file"
        else io.BytesIO
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split each row's ``bytes``, located at offset ``start`` in its document, into fragments."""
    for batch in batches:
        data, offsets = to_raw_bytes(batch["bytes"])
        doc, variant, base_offsets = (
            batch[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
        )
        for row, starts, ends, _, anchors in _iter_anchor_runs(
            data, offsets, window, anchor_bytes
        ):
            if with_bytes:
                payload = {"bytes": _slice_bytes(data, starts, ends + window - 1)}
            else:
                payload = {"windows": (ends - starts).astype(np.int32)}
            start = (base_offsets[row] + starts - offsets[row]).astype(np.int32)
            location = {"doc": doc[row], "variant": variant[row], "start": start}
            yield pa.record_batch({**location, "anchor": anchors, **payload})


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = data.data
    return pa.array(
        [view[a:b].tobytes() for a, b in zip(starts.data, ends.data)], pa.binary()
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield each block's same-anchor window runs as (row, start, end, anchor position, hash)."""
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1]
        starts, ends, anchor_pos, anchors = _minimizer_runs(block, window, anchor_bytes)
        row = np.searchsorted(offsets, block_start + anchor_pos, side="right") - 1
        starts = np.maximum(block_start + starts, offsets[row])
        ends = np.minimum(block_start + ends, offsets[row + 1] - window + 1)
        yield np.stack([row, starts, ends, block_start + anchor_pos, anchors]).compress(
            starts < ends, axis=1
        )


def _minimizer_runs(
    block: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor position and anchor hash of each run in ``block``."""
    words = np.ndarray(len(block) - _WORD_BYTES + 1, "<u8", block, strides=(1,)).copy()
    n_positions = len(block) - anchor_bytes + 1
    positions_per_window = window - anchor_bytes + 1
    hashes = chain(words[:n_positions], np.uint64(0)).view("<u4")[1::2]
    keys = hashes & np.uint32(0xFFFF0000) | np.arange(n_positions, dtype=np.uint32)
    width = 1
    while step := min(width, positions_per_window - width):
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    starts = np.flatnonzero(run_start_mask(keys))
    anchor_pos = (keys[starts] & 0xFFFF).astype(np.int64)
    anchors = words[anchor_pos + anchor_bytes - _WORD_BYTES]
    for offset in range(0, anchor_bytes - _WORD_BYTES, _WORD_BYTES):
        anchors = chain(anchors, words[anchor_pos + offset])
    return starts, np.append(starts[1:], len(keys)), anchor_pos, anchors.view(np.int64)


def _first_occurrences_in_collection(
    collection: pa.Table, window: int, file_factory: Callable[[], BinaryIO]
) -> pa.Table:
    collection = collection.sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    doc, variant, start = (
        collection[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
    )
    data, offsets = to_raw_bytes(collection["bytes"].combine_chunks())
    # Pack each window's sort key into one integer: its document's first row, then its byte offset.
    doc_first_row = np.maximum.accumulate(
        np.arange(len(doc)) * run_start_mask(doc, variant)
    )
    key_base = (doc_first_row << 32) + start - offsets[:-1]

    # Most fragments share only a short phrase. A longer anchor excludes them from the suffix sort.
    anchor_bytes = _anchor_lengths(window)[-2:][0]
    row, starts, ends, anchor_pos, anchors = np.hstack(
        list(_iter_anchor_runs(data, offsets, window, anchor_bytes))
    )
    _, anchor_idx, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_shared = anchor_counts[anchor_idx] > 1
    sort_keys = key_base[row] + starts
    n_windows = ends - starts

    strings, symbols_saved = _dictionary_encode_anchors(
        data,
        starts[is_shared],
        ends[is_shared] + window - 1,
        anchor_pos[is_shared],
        anchor_bytes,
    )
    first_keys = _first_occurrence_windows(
        strings, sort_keys[is_shared], window - symbols_saved, file_factory
    )

    first_spans = np.hstack(
        [
            np.stack([sort_keys, sort_keys + n_windows])[:, ~is_shared],
            [first_keys, first_keys + 1],
        ]
    )
    starts, ends = np.sort(first_spans)
    row, starts, ends = union_spans(starts >> 32, starts, ends)
    run_columns = {
        "start": starts.astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
    }
    return pa.table({"doc": doc[row], "variant": variant[row], **run_columns})


def _dictionary_encode_anchors(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchor_pos: np.ndarray,
    anchor_bytes: int,
) -> tuple[pa.Array, int]:
    """Return fragments as 16-bit symbols with encoded anchors, and the symbols saved per fragment.

    A dictionary code identifies the anchor's exact bytes, and its digits lie outside the byte
    range. Equal windows have their anchor at the same offset, so two windows are equal after
    encoding if and only if they were equal before.
    """
    anchor_data = sliding_window_view(data, anchor_bytes)[anchor_pos].ravel()
    anchor_offsets = np.arange(len(anchor_pos) + 1) * anchor_bytes
    codes = (
        from_raw_bytes(anchor_data, anchor_offsets, pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_digits = int(codes.max(initial=0)).bit_length() // 8 + 1

    part_starts = np.column_stack([starts, anchor_pos + anchor_bytes])
    part_sizes = np.column_stack([anchor_pos + n_digits, ends]) - part_starts
    symbols = data[concat_ranges(part_starts.ravel(), part_sizes.ravel())].astype(
        np.uint16
    )
    offsets = sizes_to_offsets(part_sizes.sum(axis=1))
    for digit in range(n_digits):
        symbols[offsets[:-1] + anchor_pos - starts + digit] = 256 + (
            codes >> 8 * digit & 255
        )
    strings = from_raw_bytes(symbols, offsets * symbols.itemsize, pa.large_binary())
    return strings, anchor_bytes - n_digits


def _first_occurrence_windows(
    strings: pa.Array,
    sort_keys: np.ndarray,
    window: int,
    file_factory: Callable[[], BinaryIO],
) -> np.ndarray:
    """Return each distinct window's minimum key (its string's sort key plus its offset)."""
    if not len(strings):
        return sort_keys
    encoded = strings.dictionary_encode()
    min_keys = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, encoded.indices.to_numpy(), sort_keys)
    data, offsets = to_raw_bytes(encoded.dictionary)
    symbols = data.view(np.uint16)
    offsets = offsets // symbols.itemsize

    lengths = np.diff(offsets)
    window_keys = []
    run_start_masks = []
    for suffixes in sorted_suffixes(symbols, offsets, file_factory):
        is_window = suffixes.offset + window <= lengths[suffixes.string]
        window_keys.append(
            min_keys[suffixes.string[is_window]] + suffixes.offset[is_window]
        )
        run_start_masks.append(suffixes.lcp[is_window] < window)
    return np.minimum.reduceat(
        np.hstack(window_keys), np.flatnonzero(np.hstack(run_start_masks))
    )
