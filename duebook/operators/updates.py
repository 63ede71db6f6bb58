"""Apply keyed updates that may arrive late, out of order or more than once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.quality import (
    REQUIRED,
    ROW_RULES,
    first_broken,
    build_field_rules,
)
from duebook.plans.frames import union_by_name
from duebook.plans.joins import lookup_join
from duebook.schema import INVOICES, TABLES, Table

# The columns that an update can set, each through ``new_<column>``.
UPDATABLE_COLUMNS = (
    "company_name",
    "email",
    "credit_limit",
    "due_date",
    "status",
    "amount_paid",
    "is_deleted",
)
UNMATCHED = "UNMATCHED"

_ROW_KEY = ["row_id", "table_name"]
_TARGET_KEY = ["key", "table_name"]


def validate_updates(
    ledger: Ledger, updates: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Join each update to every ledger row it targets, adding ``row_id`` and ``refusal``.

    ``refusal`` is ``UNMATCHED``, the first rule the update would violate, or null if it is valid.
    Values for columns missing from the target table are ignored. No update can change what a rule
    depends on, so the result is independent of arrival order.
    """
    keyed_updates = updates.withColumn("key", match_key("row_key"))
    targets = union_by_name(
        ledger.only(table.side)
        .rows(table.entity)
        .select(
            lit(table.name).alias("table_name"),
            match_key(table.entity.key).alias("key"),
            col(table.entity.id).alias("row_id"),
            "side",
            *(["invoice_date"] if table.entity is INVOICES else []),
        )
        for table in tables
    ).join(keyed_updates.select(*_TARGET_KEY).distinct(), _TARGET_KEY)

    fields = {
        name: t.fields[name]
        for name in UPDATABLE_COLUMNS
        for t in tables
        if name in t.fields
    }
    rules = build_field_rules(
        fields.values(), [name for name in ROW_RULES if name != REQUIRED]
    )
    new_values = {
        name: when(
            col("table_name").isin(
                [table.name for table in tables if name in table.fields]
            ),
            col(f"new_{name}"),
        )
        for name in fields
    }
    rejection_reason = when(col("row_id").isNull(), UNMATCHED).otherwise(
        first_broken(rules)
    )
    return (
        lookup_join(keyed_updates, targets, _TARGET_KEY)
        .withColumns(new_values)
        .select(*updates.columns, "row_id", rejection_reason.alias("refusal"))
    )


def resolve_latest_values(
    new_updates: DataFrame, applied_updates: DataFrame
) -> DataFrame:
    """Return the ``new_`` values to write for each row targeted by ``new_updates``.

    Each column is resolved by last-write-wins on change time. If the latest value comes from
    ``applied_updates``, it is already in the ledger and the result is null: a late-arriving update
    must not overwrite a newer change.
    """
    history = applied_updates.join(
        new_updates.select(*_ROW_KEY).distinct(), _ROW_KEY, "left_semi"
    )
    sequence_key = struct("changed_at", "update_id")

    def resolve_column(name: str) -> Column:
        value = col(name)
        return max_by(
            when(col("is_fresh"), value), when(value.isNotNull(), sequence_key)
        )

    return (
        union_by_name([new_updates.withColumn("is_fresh", lit(True)), history])
        .groupBy(*_ROW_KEY)
        .agg(
            *(
                resolve_column(f"new_{name}").alias(f"new_{name}")
                for name in UPDATABLE_COLUMNS
            )
        )
    )


def get_table_values(table: Table, values: DataFrame) -> DataFrame:
    """Filter :func:`resolve_latest_values` to ``table``, renaming ``row_id`` to its id column."""
    return values.where(col("table_name") == table.name).withColumnRenamed(
        "row_id", table.id
    )


def revised_rows(
    stored: DataFrame, table: Table, values: DataFrame, now: datetime
) -> DataFrame:
    """Return all ``stored`` rows of a table with the :func:`resolve_latest_values` output applied.

    Matched rows have ``updated_at`` set to ``now`` even if no value changes.
    """
    merged_columns = {
        name: coalesce(f"new_{name}", name)
        for name in UPDATABLE_COLUMNS
        if name in table.fields
    }
    updated_at = when(isnull("table_name"), col("updated_at")).otherwise(
        timestamp_ntz_lit(now)
    )
    return stored.join(get_table_values(table, values), table.id, "left").withColumns(
        {**merged_columns, "updated_at": updated_at}
    )


def get_updated_rows(ledger: Ledger, applied_updates: DataFrame) -> DataFrame:
    """Return the update count and current values of each row targeted by ``applied_updates``."""
    update_counts = applied_updates.groupBy(*_ROW_KEY).agg(
        count("*").alias("updates_applied")
    )
    current_rows = union_by_name(
        ledger.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            *(name for name in UPDATABLE_COLUMNS if name in table.fields),
            "updated_at",
        )
        for table in TABLES
    )
    return current_rows.join(update_counts, _ROW_KEY).select(
        "table_name", "row_id", "updates_applied", *UPDATABLE_COLUMNS, "updated_at"
    )
