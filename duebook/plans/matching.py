"""FIFO allocation of source amounts to target amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct, when

from duebook.plans.windows import last_non_null, with_window_measures, running_sum
from duebook.schema import MONEY_TOTAL


def match_in_order(
    items: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Allocate source amounts to targets in FIFO order within each group.

    ``items`` holds both sources and targets and should be cheap to scan. Besides the ``groups``
    and ``order`` columns it has ``is_source``, ``item_id`` and a positive ``amount``. The result
    has one row per allocation: the group, ``source_id``, ``target_id``, ``amount``, and the
    balances remaining after it as ``source_left`` and ``target_left``.

    Running totals map each source and target to an interval, and an allocation is the overlap of
    two intervals. One ordered pass over the interval starts finds every overlap, so the cost grows
    with the sum of the source and target counts rather than their product. Pass ``at_most``, an
    upper bound on the row count, to skip counting ``items``.
    """
    at_most = items.count() if at_most is None else at_most
    queue_keys = [*groups, "is_source"]
    totals = with_window_measures(
        items, queue_keys, order, at_most, end=running_sum(col("amount"))
    )
    intervals = totals.select(
        *groups,
        "is_source",
        "item_id",
        (col("end") - col("amount")).cast(MONEY_TOTAL).alias("start"),
        col("end").cast(MONEY_TOTAL),
    )
    interval = struct("item_id", "end")
    candidates = with_window_measures(
        intervals,
        groups,
        ["start", "is_source"],
        at_most,
        source=last_non_null(when(col("is_source"), interval)),
        target=last_non_null(when(~col("is_source"), interval)),
    )
    overlap_end = least("source.end", "target.end")
    return candidates.where("source.end > start AND target.end > start").select(
        *groups,
        col("source.item_id").alias("source_id"),
        col("target.item_id").alias("target_id"),
        (overlap_end - col("start")).alias("amount"),
        (col("source.end") - overlap_end).alias("source_left"),
        (col("target.end") - overlap_end).alias("target_left"),
    )
