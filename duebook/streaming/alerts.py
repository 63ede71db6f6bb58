"""Raise an alert whenever a new invoice takes a customer over its credit limit.

Invoices and payments each arrive in ``created_at`` order, but one stream may lag the other.
An entry is therefore buffered until both streams have passed its event time, so a delayed payment
never causes a false alert. While one stream is idle, the other's entries stay pending until it
resumes or :func:`release_waiting` is run. A payment also stays pending while its invoice is in
neither the ledger nor the stream, and is counted from the batch in which the invoice appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, last, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.money import zero_if_null
from duebook.ledger import Ledger
from duebook.operators.balances import to_account_entries
from duebook.plans.frames import get_schema_ddl, conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number, running_sum
from duebook.schema import (
    ACCOUNT_KEY,
    AR,
    INVOICES,
    MONEY,
    MONEY_TOTAL,
    PAYMENTS,
    Table,
)
from duebook.sources.store import Append, Change, Draft, Replace, Upsert
from duebook.streaming.runner import StreamRunner

ALERT_OUTBOX = "credit_alert_outbox"
_PENDING_TABLE = "credit_alert_waiting"
_CUSTOMERS_TABLE = "credit_alert_customers"
_STREAMED_INVOICES_TABLE = "credit_alert_invoices"

_ALERT_SCHEMA = (
    "invoice_id bigint, customer_id bigint, alert_no bigint, alerted_at timestamp_ntz, "
    f"credit_limit {MONEY}, balance_after {MONEY_TOTAL}"
)
_CUSTOMER_SCHEMA = (
    f"side string, partner_id bigint, balance {MONEY_TOTAL}, alerts bigint"
)
_OWNER_COLUMNS = ["partner_id", "is_deleted"]
_ENTRY_ORDER = ["created_at", "entry_type", "entry_id"]
# Columns retained from each input row. Alerts don't use descriptive columns, so those are null.
_RETAINED_COLUMNS = [
    "side",
    "invoice_id",
    "payment_id",
    *_OWNER_COLUMNS,
    "total_amount",
    "amount_paid",
    "created_at",
]
_DESCRIPTIVE_COLUMNS = [
    "invoice_number",
    "invoice_date",
    "payment_number",
    "payment_date",
    "payment_method",
]


def start_credit_alerts(runner: StreamRunner) -> StreamingQuery:
    """Start a stream that appends alerts to ``credit_alert_outbox``.

    Credit limits come from the store's ledger, which is reloaded for every batch. A payment's
    customer is resolved through its invoice, from either the ledger or the stream.
    """
    stream_df = union_by_name(
        runner.read(Table(AR, entity)) for entity in (INVOICES, PAYMENTS)
    )
    return runner.start(
        stream_df,
        lambda draft, batch_df, _: _process_batch(draft, batch_df, draft.ledger([AR])),
    )


def release_waiting(draft: Draft, ledger: Ledger) -> None:
    """Flush pending entries. Run this once both streams are known to be complete."""
    if _PENDING_TABLE in draft.tables:
        _process_ready_rows(
            draft, draft.read(_PENDING_TABLE), lit(True), ledger.only(AR)
        )


def _process_batch(draft: Draft, batch_df: DataFrame, ledger: Ledger) -> None:
    is_invoice = isnull("payment_id")
    event_time = col("created_at")
    # Each stream's latest entry always stays pending, so pending rows track both streams' progress.
    df = union_by_name(
        [
            draft.read(_PENDING_TABLE, get_schema_ddl(batch_df)),
            batch_df.withColumn("is_new", lit(True)),
        ]
    )
    max_event_times = df.agg(
        *(F.max(when(in_stream, event_time)) for in_stream in (is_invoice, ~is_invoice))
    ).first()
    is_ready = (
        event_time < timestamp_ntz_lit(min(max_event_times))
        if all(max_event_times)
        else lit(False)
    )
    # A micro-batch gets no predicate pushdown or column pruning, so each use would scan it in full.
    df = materialize(
        df.select(*_RETAINED_COLUMNS, "is_new", is_ready.alias("is_ready"))
    )
    new_invoices = df.where(is_invoice & col("is_new"))
    draft.write(
        Append(
            _STREAMED_INVOICES_TABLE, new_invoices.select("invoice_id", *_OWNER_COLUMNS)
        )
    )
    _process_ready_rows(draft, df, col("is_ready"), ledger)


def _process_ready_rows(
    draft: Draft, df: DataFrame, is_ready: Column, ledger: Ledger
) -> None:
    ready_df = df.where(is_ready).where("NOT is_deleted")
    invoices = ready_df.where("payment_id IS NULL")
    payments = _attach_invoice(ready_df.where("payment_id IS NOT NULL"), draft, ledger)
    pending_df = union_by_name(
        [df.where(~is_ready), payments.where("is_unknown")]
    ).select(*_RETAINED_COLUMNS)
    valid_payments = (
        payments.drop(*_OWNER_COLUMNS).select("*", "invoice.*").where("NOT is_deleted")
    )
    null_columns = dict.fromkeys(_DESCRIPTIVE_COLUMNS, lit(None))
    entries = to_account_entries(
        invoices.withColumns(null_columns), valid_payments.withColumns(null_columns)
    )
    draft.write(
        Replace(_PENDING_TABLE, pending_df),
        *_build_alert_changes(draft, entries, ledger),
    )


def _attach_invoice(payments: DataFrame, draft: Draft, ledger: Ledger) -> DataFrame:
    """Add an ``invoice`` struct from the ledger, falling back to streamed invoices, then null."""
    payments = _lookup_invoices(payments, ledger.invoices)
    unmatched_df = payments.where("is_unknown")
    if not unmatched_df.count():
        return payments
    return union_by_name(
        [
            payments.where("NOT is_unknown"),
            _lookup_invoices(unmatched_df, draft.read(_STREAMED_INVOICES_TABLE)),
        ]
    )


def _lookup_invoices(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Materialize payments joined to their ``invoice``, flagging unmatched rows ``is_unknown``."""
    invoice_lookup = (
        invoices.join(
            payments.select("invoice_id").distinct(), "invoice_id", "left_semi"
        )
        .groupBy("invoice_id")
        .agg(last(struct(*_OWNER_COLUMNS)).alias("invoice"))
    )
    joined_df = lookup_join(
        payments.select(*_RETAINED_COLUMNS), invoice_lookup, ["invoice_id"]
    )
    # A filter on a boolean flag can be pushed down to the scan; a null check on a struct cannot.
    return materialize(joined_df.withColumn("is_unknown", isnull("invoice")))


def _build_alert_changes(
    draft: Draft, entries: DataFrame, ledger: Ledger
) -> list[Change]:
    """Build changes that append new alerts and update customer balances and alert counts."""
    customer_limits = (
        ledger.live.partners.where("credit_limit > 0")
        .select(*ACCOUNT_KEY, "credit_limit")
        .join(draft.read(_CUSTOMERS_TABLE, _CUSTOMER_SCHEMA), ACCOUNT_KEY, "left")
    )
    entries = materialize(
        lookup_join(entries, customer_limits, ACCOUNT_KEY, "inner")
        .select(
            *ACCOUNT_KEY,
            *_ENTRY_ORDER,
            "signed_amount",
            "credit_limit",
            "balance",
            "alerts",
        )
        .fillna(0, ["balance", "alerts"])
    )
    breaches = materialize(
        with_window_measures(
            entries, ACCOUNT_KEY, _ENTRY_ORDER, change=running_sum(col("signed_amount"))
        )
        .withColumn("balance_after", expr("balance + change"))
        .where("entry_type = 'INVOICE'")
        .where(
            "balance_after - signed_amount <= credit_limit AND credit_limit < balance_after"
        )
    )
    alerts = (
        with_window_measures(breaches, ACCOUNT_KEY, _ENTRY_ORDER, turn=row_number())
        .withColumn("alert_no", expr("alerts + turn"))
        .withColumnsRenamed(
            {
                "entry_id": "invoice_id",
                "partner_id": "customer_id",
                "created_at": "alerted_at",
            }
        )
    )
    alert_increments = breaches.selectExpr(
        *ACCOUNT_KEY, "balance", "alerts", "1 AS raised"
    )
    customers = (
        union_by_name([entries, alert_increments])
        .groupBy(*ACCOUNT_KEY)
        .agg(
            (F.max("balance") + F.sum("signed_amount")).alias("balance"),
            (F.max("alerts") + zero_if_null(F.sum("raised"))).alias("alerts"),
        )
    )
    return [
        Append(ALERT_OUTBOX, conform_to_schema(alerts, _ALERT_SCHEMA)),
        Upsert(
            _CUSTOMERS_TABLE,
            materialize(conform_to_schema(customers, _CUSTOMER_SCHEMA)),
            ACCOUNT_KEY,
        ),
    ]
