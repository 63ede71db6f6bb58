"""Assign sequential ids to new rows, continuing from a ledger table's maximum id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from duebook.functions.money import zero_if_null
from duebook.ledger import Ledger
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number
from duebook.schema import ENTITIES, load_feed


def _assign_sequential_ids(
    df: DataFrame,
    existing_ids: DataFrame,
    table_keys: Sequence[str],
    order_by: Sequence[str],
    id_column: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Assign ids after the maximum existing ``id`` of each table, identified by ``table_keys``."""
    max_ids = existing_ids.groupBy(*table_keys).agg(F.max("id").alias("highest_id"))
    # One row per ledger table, so at most six rows are broadcast.
    return (
        with_window_measures(
            df, table_keys, order_by, max_rows, **{id_column: row_number()}
        )
        .join(broadcast(max_ids), list(table_keys), "left")
        .withColumn(id_column, col(id_column) + zero_if_null("highest_id"))
        .drop("highest_id")
    )


def with_new_ids(
    df: DataFrame,
    existing: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``id_column`` with consecutive ids following each side's maximum id in ``existing``.

    Ids break ties in FIFO netting, so they follow ``order_by`` and do not depend on partitioning.
    ``max_rows`` is an upper bound on the row count, as in ``with_window_measures``.
    """
    existing_ids = existing.select("side", col(id_column).alias("id"))
    return _assign_sequential_ids(
        df, existing_ids, ["side"], order_by, id_column, max_rows
    )


def appended_rows(
    stored: DataFrame, assigned_ids: DataFrame, id_column: str
) -> DataFrame:
    """Join ``assigned_ids`` from :func:`with_new_ids` to the corresponding ``stored`` rows.

    New ids exceed all previous ids, so filtering on the minimum lets the scan skip older files.
    """
    is_new = lit(False)
    for side, min_id in assigned_ids.groupBy("side").agg(F.min(id_column)).collect():
        is_new |= (col("side") == side) & (col(id_column) >= min_id)
    return stored.where(is_new).join(assigned_ids, [id_column, "side"])


def renumber_books(lines: Ledger, ledger: Ledger) -> DataFrame:
    """Assign a ``new_id`` to each AR or AP load line, and a ``new_parent_id`` to child lines.

    If several parent lines share an id, children reference the first one in input order.
    """
    source_ids = union_by_name(
        lines.rows(entity).select(
            lit(level).alias("level"),
            lit(load_feed(entity).name).alias("source_table"),
            "line_id",
            "side",
            col(entity.id).alias("old_id"),
            (col(entity.parent.id) if entity.parent else lit(None)).alias(
                "old_parent_id"
            ),
        )
        for level, entity in enumerate(ENTITIES)
    ).where("side IN ('AR', 'AP')")
    existing_ids = union_by_name(
        ledger.rows(entity).selectExpr(
            f"{level} AS level", "side", f"{entity.id} AS id"
        )
        for level, entity in enumerate(ENTITIES)
    )
    id_mapping = materialize(
        _assign_sequential_ids(
            source_ids, existing_ids, ["level", "side"], ["line_id"], "new_id"
        )
    )
    parent_id_mapping = id_mapping.groupBy(
        (col("level") + 1).alias("level"), "side", col("old_id").alias("old_parent_id")
    ).agg(F.min("new_id").alias("new_parent_id"))
    return conform_to_schema(
        lookup_join(id_mapping, parent_id_mapping, ["old_parent_id", "level", "side"]),
        "source_table string, line_id bigint, side string, new_id bigint, new_parent_id bigint",
    )
