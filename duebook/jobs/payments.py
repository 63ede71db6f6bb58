"""Record regular payments against the invoices of an existing ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.money import zero_if_null
from duebook.operators.balances import paid_by_invoice
from duebook.operators.identifiers import appended_rows, with_new_ids
from duebook.operators.payments import RECORDED, validate_payments
from duebook.operators.quality import with_audit_timestamps
from duebook.plans.frames import (
    content_hash,
    conform_to_schema,
    union_by_name,
    filter_unprocessed,
)
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import INVOICE, MONEY_TOTAL, PAYMENTS
from duebook.sources.store import Append, Draft, Version, build_inserts

RECORDED_LINES = "recorded_payment_lines"
REJECTED_LINES = "refused_payment_lines"
_VALIDATED_LINES = "judged_payment_lines"


def record_payments(draft: Draft, lines: DataFrame, now: datetime) -> None:
    """Append valid lines to their side's payments table and quarantine the rest unmodified.

    New IDs are assigned in ``line_id`` order. Invoices are not modified; ``repair_statuses``
    updates their statuses. Lines already processed with identical content are skipped.
    """
    lines = filter_unprocessed(
        lines, draft.read(_VALIDATED_LINES, "content_hash binary")
    )
    validated = materialize(validate_payments(draft.ledger(), lines))
    is_recorded = col("outcome") == RECORDED
    accepted_with_ids = with_new_ids(
        validated.where(is_recorded), draft.newest().payments, PAYMENTS.id, ["line_id"]
    )
    payments = materialize(with_audit_timestamps(accepted_with_ids, now))
    rejection_reasons = validated.where(~is_recorded).select(
        "line_id", "outcome", "broken_rule"
    )
    draft.write(
        *build_inserts(PAYMENTS, payments),
        Append(
            RECORDED_LINES, payments.select("line_id", "outcome", "side", PAYMENTS.id)
        ),
        Append(REJECTED_LINES, lines.join(rejection_reasons, "line_id")),
        Append(_VALIDATED_LINES, lines.select(content_hash(lines.columns))),
    )


def payment_outcomes(version: Version) -> DataFrame:
    """Return each line's outcome and, for recorded lines, the invoice's current balance."""
    ledger = version.ledger()
    recorded = materialize(
        appended_rows(ledger.payments, version.read(RECORDED_LINES), PAYMENTS.id)
    )
    invoice_keys = recorded.select(*INVOICE).distinct()
    paid_amounts = paid_by_invoice(
        ledger.with_rows(PAYMENTS, ledger.payments.join(invoice_keys, INVOICE, "semi"))
    )
    balances = (
        ledger.invoices.join(invoice_keys, INVOICE, "semi")
        .join(paid_amounts, INVOICE, "left")
        .select(
            *INVOICE,
            (col("total_amount") - zero_if_null("paid_amount")).alias(
                "remaining_amount"
            ),
        )
    )
    rejected = version.read(REJECTED_LINES).select("line_id", "side", "outcome")
    return conform_to_schema(
        union_by_name([lookup_join(recorded, balances, INVOICE), rejected]),
        "line_id bigint, side string, outcome string, payment_id bigint, payment_method string, "
        f"remaining_amount {MONEY_TOTAL}",
    )
