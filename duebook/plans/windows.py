"""Ordered window functions that tolerate skewed groups.

A standard window sends each group to one task, which creates a straggler when one partner holds a
third of the invoices or when the group is an entire ledger side. This module detects such groups by
sampling and range-partitions them into slices of similar size. The window runs within each slice,
and the results for split groups are then corrected using one partial aggregate row per slice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from duebook.plans.scratch import materialize_with_count

MIN_SLICE_ROWS = "spark.duebook.window.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000
# Slices are hash-partitioned, so several per task balance the load despite collisions.
_SLICES_PER_TASK = 4
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into a per-slice result and a cross-slice correction."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _add(inside: Column, outside: Column) -> Column:
    return coalesce(inside + outside, inside)


def running_sum(value: Column) -> Measure:
    """Sum a non-null ``value`` from the start of the group through the current row."""
    return Measure(
        inside=lambda w: F.sum(value).over(w.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda _: F.sum(value),
        outside=lambda partial, w: F.sum(partial).over(
            w.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=_add,
    )


def row_number() -> Measure:
    """Number the rows within each group, starting at 1."""
    return running_sum(lit(1))


def group_sum(value: Column) -> Measure:
    """Sum a non-null ``value`` over the entire group."""
    return Measure(
        inside=lambda w: F.sum(value).over(w.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(value),
        outside=lambda partial, w: F.sum(partial).over(w.rowsBetween(*_UNBOUNDED_FRAME))
        - partial,
        combine=_add,
    )


def last_non_null(value: Column) -> Measure:
    """Take the last non-null ``value`` in the group, up to and including the current row."""
    return Measure(
        inside=lambda w: last(value, True).over(w.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        outside=lambda partial, w: last(partial, True).over(
            w.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def lag(value: Column) -> Measure:
    """Take a non-null ``value`` from the previous row, or null on the group's first row."""
    return Measure(
        inside=lambda w: F.lag(value).over(w),
        summary=lambda sort_key: max_by(value, sort_key),
        outside=lambda partial, w: F.lag(partial).over(w),
    )


def lead(value: Column) -> Measure:
    """Take a non-null ``value`` from the next row, or null on the group's last row."""
    return Measure(
        inside=lambda w: F.lead(value).over(w),
        summary=lambda sort_key: min_by(value, sort_key),
        outside=lambda partial, w: F.lead(partial).over(w),
    )


def with_window_measures(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    at_most: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed within ``groups`` in ascending ``order``.

    Group columns must not be null, and ``order`` must be unique within each group. ``df`` is
    scanned several times, mostly for its key columns, so materialize it first if it is expensive.
    Alternatively, pass ``at_most`` as an upper bound on the row count: ``df`` is then materialized
    here, but only if it may need slicing. The result never depends on the slice boundaries.
    """
    row_count = df.count() if at_most is None else at_most
    if at_most is not None and _slice_count(df, at_most):
        df, row_count = materialize_with_count(df)
    boundaries = _sample_slice_boundaries(df, row_count, groups, order)
    sliced = (
        boundaries.slice(df) if boundaries else df.withColumn(_SLICE_COLUMN, lit(0))
    )
    slice_window = Window.partitionBy(*groups, _SLICE_COLUMN).orderBy(*order)
    result = sliced.withColumns(
        {name: m.inside(slice_window) for name, m in measures.items()}
    )
    if not boundaries:
        return result.drop(_SLICE_COLUMN)

    # A group with n boundaries has n + 1 slices, which caps the broadcast at 2 * _MAX_SLICES rows.
    aliases = {name: f"_outside_{name}" for name in measures}
    group_window = Window.partitionBy(*groups).orderBy(_SLICE_COLUMN)
    corrections = (
        sliced.where(boundaries.group_is_cut)
        .groupBy(_SLICE_COLUMN, *groups)
        .agg(
            *(
                m.summary(struct(*order)).alias(aliases[name])
                for name, m in measures.items()
            )
        )
        .withColumns(
            {
                aliases[name]: m.outside(col(aliases[name]), group_window)
                for name, m in measures.items()
            }
        )
    )
    return result.join(broadcast(corrections), [_SLICE_COLUMN, *groups], "left").select(
        *df.columns,
        *(
            m.combine(col(name), col(aliases[name])).alias(name)
            for name, m in measures.items()
        ),
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """A constant, sorted array of ``count`` boundary keys, and expressions to assign slices."""

    keys: Column
    count: int
    row_key: Column
    group_is_cut: Column

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row of a split group a slice index by binary search over the boundaries."""
        index = col(_SLICE_COLUMN)
        df = df.withColumns(
            {"_key": when(self.group_is_cut, self.row_key), _SLICE_COLUMN: lit(0)}
        )
        for bit in reversed(range(self.count.bit_length())):
            candidate = index + (1 << bit)
            at_or_above = col("_key") >= try_element_at(self.keys, candidate)
            df = df.withColumn(
                _SLICE_COLUMN, when(at_or_above, candidate).otherwise(index)
            )
        # The optimizer inlines a join key through all projections, tripling the expression at each
        # step above. The explode acts as an optimization barrier.
        return df.drop("_key").withColumn(_SLICE_COLUMN, explode(array(index)))


def _slice_count(df: DataFrame, row_count: int) -> int:
    """Return the number of slices for ``row_count`` rows, or 0 if too few to benefit."""
    conf = df.sparkSession.conf
    slice_count = min(
        math.ceil(
            row_count / int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
        ),
        _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_SLICES,
    )
    return slice_count if slice_count > 2 else 0


def _sample_slice_boundaries(
    df: DataFrame, row_count: int, groups: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Select evenly spaced boundary keys from a sample, for groups larger than one slice."""
    slice_count = _slice_count(df, row_count)
    if not slice_count:
        return None

    group_hash = xxhash64(lit(0), *groups)
    key = struct(*groups, *order)
    step = min(_SAMPLES_PER_SLICE, row_count // slice_count)
    sample = df.sample(step * slice_count / row_count, seed=0).select(
        key.alias("key"),
        to_json(key, _LOSSLESS_JSON_OPTIONS).alias("text"),
        group_hash.alias("group"),
    )
    # The limit is far above the sample size; it lets Spark sort the sample without a shuffle.
    candidates = (
        sample.orderBy("key")
        .limit(4 * step * slice_count)
        .drop("key")
        .collect()[step::step]
    )
    skewed_groups = {
        group for group, n in Counter(row.group for row in candidates).items() if n > 1
    }
    json_keys = [row.text for row in candidates if row.group in skewed_groups]
    if not json_keys:
        return None
    keys = from_json(
        lit(f"[{','.join(json_keys)}]"),
        f"array<{sample.dtypes[0][1]}>",
        _LOSSLESS_JSON_OPTIONS,
    )
    return _SliceBoundaries(keys, len(json_keys), key, group_hash.isin(skewed_groups))
