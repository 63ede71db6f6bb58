"""Maintenance jobs for the stored ledger tables and their derived tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duebook.ledger import Ledger
from duebook.operators.merging import plan_merge
from duebook.operators.partners import plan_upsert
from duebook.operators.running_balances import compute_invoice_balances
from duebook.operators.statuses import correct_stale_statuses
from duebook.operators.updates import (
    validate_updates,
    revised_rows,
    get_table_values,
    resolve_latest_values,
)
from duebook.plans.frames import union_by_name
from duebook.plans.scratch import materialize
from duebook.reports.credit import limit_history
from duebook.schema import (
    ACCOUNT_KEY,
    INVOICE,
    INVOICES,
    PARTNERS,
    TABLES,
    UPDATES,
    Table,
)
from duebook.sources.store import Append, Draft, Replace, Rewrite, Upsert, build_upserts

APPLIED_UPDATES = "applied_updates"
REJECTED_UPDATES = "refused_updates"
UPSERTED_PARTNERS = "upserted_partners"
INVALID_PARTNER_LINES = "unusable_partner_lines"
MERGED_PARTNERS = "merged_partners"
STATUS_REPAIRS = "status_repairs"
INVOICE_BALANCES = "invoice_balances"
CREDIT_LIMIT_HISTORY = "credit_limit_history"

_VALIDATED_UPDATE_SCHEMA = f"{UPDATES.schema}, row_id bigint, refusal string"


def apply_updates(draft: Draft, changes: DataFrame, now: datetime) -> None:
    """Merge keyed updates into the six ledger tables and quarantine rejected or unmatched ones.

    Updates are deduplicated by ``update_id``, so redelivery in the same or a later run is a no-op.
    A late-arriving update does not overwrite a newer change.
    """
    applied = draft.read(APPLIED_UPDATES, _VALIDATED_UPDATE_SCHEMA)
    processed_ids = union_by_name(
        [applied, draft.read(REJECTED_UPDATES, _VALIDATED_UPDATE_SCHEMA)]
    ).select("update_id")
    incoming = changes.distinct()
    redelivered_ids = processed_ids.join(
        incoming.select("update_id"), "update_id", "left_semi"
    )
    new_updates = incoming.join(redelivered_ids, "update_id", "left_anti")

    validated = materialize(validate_updates(draft.ledger(), new_updates))
    accepted = validated.where("refusal IS NULL")
    latest_values = materialize(resolve_latest_values(accepted, applied))

    def build_rewrite(table: Table) -> Rewrite:
        update_rows = partial(revised_rows, table=table, values=latest_values, now=now)
        return Rewrite(table.name, get_table_values(table, latest_values), update_rows)

    draft.write(
        *map(build_rewrite, TABLES),
        Append(APPLIED_UPDATES, accepted),
        Append(REJECTED_UPDATES, validated.where("refusal IS NOT NULL")),
    )


def upsert_partners(draft: Draft, lines: DataFrame, now: datetime) -> None:
    """Upsert partners by code and record each merge action in ``upserted_partners``."""
    plan = plan_upsert(draft.ledger(), lines, now)
    upserted = materialize(
        union_by_name(
            df.selectExpr("side", *PARTNERS.columns, f"'{action}' AS merge_action")
            for action, df in (("UPDATED", plan.updated), ("INSERTED", plan.inserted))
        )
    )
    draft.write(
        *build_upserts(PARTNERS, upserted),
        Replace(UPSERTED_PARTNERS, upserted.select(*ACCOUNT_KEY, "merge_action")),
        Append(INVALID_PARTNER_LINES, plan.unusable),
    )


def merge_duplicate_partners(draft: Draft, now: datetime) -> None:
    """Merge each company's duplicate accounts and log the merges in ``merged_partners``."""
    plan = plan_merge(draft.ledger(), now)
    draft.write(
        *build_upserts(PARTNERS, plan.partners),
        *build_upserts(INVOICES, materialize(plan.invoices)),
        Append(MERGED_PARTNERS, plan.log),
    )


def repair_statuses(draft: Draft, now: datetime) -> None:
    """Recompute invoice statuses from payments; ``status_repairs`` lists this run's changes."""
    invoices = materialize(correct_stale_statuses(draft.ledger(), now))
    draft.write(
        *build_upserts(INVOICES, invoices),
        Replace(STATUS_REPAIRS, invoices.select(*INVOICE, "paid_amount", "old_status")),
    )


def refresh_balances(draft: Draft) -> None:
    """Incrementally refresh ``invoice_balances`` from the stored invoices and payments.

    The manifest tracks which source folders have been merged. Only the other folders are diffed,
    and balances are recomputed for invoices with inserted, updated or deleted rows. Change
    detection does not rely on timestamps, so it also picks up late, corrected and deleted rows.
    """
    sources = [table for table in TABLES if table.entity is not PARTNERS]
    changed_keys = materialize(
        union_by_name(
            _find_changed_invoices(draft, table) for table in sources
        ).distinct()
    )
    balances = materialize(compute_invoice_balances(draft.ledger(), changed_keys))
    draft.write(Upsert(INVOICE_BALANCES, balances, INVOICE, stale=changed_keys))
    draft.tables.update(
        {_merged_snapshot_name(table): draft.tables[table.name] for table in sources}
    )


def _merged_snapshot_name(table: Table) -> str:
    return f"{table.name}_in_balances"


def _find_changed_invoices(draft: Draft, table: Table) -> DataFrame:
    """Return the invoice keys of rows that changed since the table's last merged snapshot."""
    current = draft.tables[table.name]
    merged = draft.tables.get(_merged_snapshot_name(table))
    changed_rows = current.apart_from(merged).read(draft.spark)
    if merged and (replaced := merged.apart_from(current)).folders:
        old_rows = replaced.read(draft.spark).selectExpr("*", "-1 AS sign")
        grouped = union_by_name(
            [old_rows, changed_rows.selectExpr("*", "1 AS sign")]
        ).groupBy(*table.fields)
        changed_rows = grouped.agg(F.sum("sign").alias("net")).where("net != 0")
    return changed_rows.select("invoice_id", lit(table.side).alias("side"))


def record_limit_history(draft: Draft, ledger: Ledger, changes: DataFrame) -> None:
    """Write ``credit_limit_history`` from a ledger and the updates not yet applied to it."""
    draft.write(Replace(CREDIT_LIMIT_HISTORY, limit_history(ledger, changes)))
