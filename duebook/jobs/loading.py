"""Initialize an empty ledger, run a full load, or append to an existing ledger."""

from __future__ import annotations

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.ledger import Ledger
from duebook.operators.loading import (
    APPENDED,
    LOADED,
    MATCHED,
    validate_append,
    validate_load,
)
from duebook.operators.quality import with_audit_timestamps
from duebook.plans.frames import empty_dataframe, union_by_name
from duebook.schema import ENTITIES, load_feed
from duebook.sources.store import (
    Change,
    Draft,
    Replace,
    build_replacements,
    build_inserts,
    write_ledger,
)

LOAD_OUTCOMES = "load_outcomes"
APPEND_OUTCOMES = "append_outcomes"


def reset_ledger(draft: Draft) -> None:
    """Create or truncate the six ledger tables."""
    write_ledger(
        draft,
        Ledger.from_tables(lambda table: empty_dataframe(draft.spark, table.schema)),
    )


def load_ledger(draft: Draft, lines: Ledger, now: datetime) -> None:
    """Overwrite the six tables with the input rows that pass validation.

    Parents are validated first, and all tables are published atomically, so no child is visible
    before its parent. Rejected rows go to ``refused_partners``, ``refused_invoices`` and
    ``refused_payments``, and ``load_outcomes`` records the outcome of every input row.
    """
    validated = validate_load(lines)
    loaded = validated.where(col("outcome") == LOADED)
    replacements = [
        build_replacements(entity, with_audit_timestamps(loaded.rows(entity), now))
        for entity in ENTITIES
    ]
    draft.write(
        *chain(*replacements),
        *_build_rejection_changes(validated, LOADED),
        Replace(LOAD_OUTCOMES, _build_outcomes(validated)),
    )


def append_books(draft: Draft, lines: Ledger, now: datetime) -> None:
    """Append the input rows with new ids, remapping foreign keys to their parents' ledger ids.

    Rejected rows are quarantined as in :func:`load_ledger`, and ``append_outcomes`` records every
    row's outcome. A rerun appends nothing, because the codes and numbers already exist.
    """
    validated = validate_append(lines, draft.ledger())
    inserts = []
    for entity in ENTITIES:
        new_rows = validated.rows(entity).where(col("outcome") == APPENDED)
        if entity.parent:
            new_rows = new_rows.withColumn(entity.parent.id, col("ledger_parent_id"))
        inserts += build_inserts(
            entity,
            with_audit_timestamps(
                new_rows.withColumn(entity.id, col("ledger_id")), now
            ),
        )
    outcomes = _build_outcomes(validated, "ledger_id", "ledger_parent_id")
    draft.write(
        *inserts,
        *_build_rejection_changes(validated, APPENDED, MATCHED),
        Replace(APPEND_OUTCOMES, outcomes),
    )


def _build_rejection_changes(
    validated: Ledger, *accepted_outcomes: str
) -> list[Change]:
    rejected = validated.where(~col("outcome").isin(*accepted_outcomes))
    return [
        Replace(f"refused_{entity.name}", rejected.rows(entity)) for entity in ENTITIES
    ]


def _build_outcomes(validated: Ledger, *extra_cols: str) -> DataFrame:
    return union_by_name(
        validated.rows(entity).selectExpr(
            f"'{load_feed(entity).name}' AS source_table",
            "line_id",
            "side",
            "outcome",
            *extra_cols,
        )
        for entity in ENTITIES
    )
