"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

INPUT = "input"


def nest_input(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in the ``INPUT`` struct to avoid collisions with temporary columns."""
    return df.select(
        F.struct("*").alias(INPUT),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_input(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo :func:`nest_input` and append ``added_columns``, replacing same-named input columns."""
    added_names = {name.lower() for name in added_columns}
    input_columns = [
        name
        for name in df.schema[INPUT].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col(INPUT)[name].alias(name) for name in input_columns), *added_columns
    )


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns without letting later filters or projections re-evaluate it."""
    return inline(array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of an expensive struct expression to ``df``, evaluating it only once."""
    expanded = df.select(F.struct("*").alias(INPUT), expand_struct(struct))
    return unnest_input(expanded, *expanded.columns[1:])


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Build a document key that handles null or duplicate ``doc_id``. Equal rows share a key."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often the lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running totals of an array, or running maxima with ``combine=F.greatest``.

    Appending to an accumulator would copy it at every element. This doubles the stride on each
    pass instead (Hillis and Steele, 1986), so the cost is O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The array must be sorted by ``start``."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == size(sorted_spans) - 1)
            | (get(sorted_spans, i + 1)["start"] > end),
        )
        return zip_with(starts, ends, span)

    return let(
        spans,
        lambda items: let(
            prefix_scan(items["end"], greatest), lambda max_ends: merge(items, max_ends)
        ),
    )


def between(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans. The first and last gaps may be empty."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length)), span)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return total(transform(spans, lambda s: s["end"] - s["start"]))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring for each span, with offsets given in code points."""

    def extract_span(utf32: Column, text_span: Column) -> Column:
        span_bytes = utf32.substr(
            4 * text_span["start"] + 1, 4 * (text_span["end"] - text_span["start"])
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    # UTF-32 allows constant-time indexing; UTF-8 would rescan from the start for every span.
    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_span(utf32, s)),
    )
