"""Paid amounts and outstanding balances, per invoice and per partner.

Balances are derived from payments, never from an invoice's stored status, which is set manually.
The per-invoice functions exclude deleted invoices and payments but do not join to partners.
Callers apply :func:`filter_active_partners` or :func:`with_partner` as late as possible, usually
after filtering or aggregating by partner, when the data is small and no longer skewed by partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lag, lead, when

from duebook.functions.money import zero_if_null
from duebook.ledger import Ledger
from duebook.plans.frames import union_by_name
from duebook.plans.joins import prefilter_by_keys
from duebook.schema import ACCOUNT_KEY, INVOICE, INVOICES, MONEY, MONEY_TOTAL, PAYMENTS


def filter_active_partners(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Keep the rows whose partner exists and is not deleted."""
    return df.join(ledger.live.partners, ACCOUNT_KEY, "left_semi")


def without_deleted_partners(ledger: Ledger) -> Ledger:
    """Drop invoices of missing or deleted partners. Use before exploding invoices to many rows."""
    return ledger.with_rows(INVOICES, filter_active_partners(ledger.invoices, ledger))


def with_partner(df: DataFrame, ledger: Ledger, *columns: str) -> DataFrame:
    """Filter rows like :func:`filter_active_partners` and add the partner's ``columns``."""
    return df.join(ledger.live.partners.select(*ACCOUNT_KEY, *columns), ACCOUNT_KEY)


def restrict_to_invoices(ledger: Ledger, invoices: DataFrame) -> Ledger:
    """Restrict the ledger to ``invoices`` so their balances are cheaper to compute."""
    payments = prefilter_by_keys(ledger.payments, invoices, INVOICE)
    return ledger.with_rows(INVOICES, invoices).with_rows(PAYMENTS, payments)


def restrict_to_accounts(ledger: Ledger, accounts: DataFrame) -> Ledger:
    """Restrict the ledger to the invoices of ``accounts`` using :func:`restrict_to_invoices`."""
    return restrict_to_invoices(
        ledger, ledger.invoices.join(accounts, ACCOUNT_KEY, "left_semi")
    )


def paid_by_invoice(ledger: Ledger) -> DataFrame:
    """Count and sum each invoice's non-deleted payments, regardless of date or method."""
    return ledger.live.payments.groupBy(*INVOICE).agg(
        count("*").alias("payment_count"), F.sum("amount_paid").alias("paid_amount")
    )


def invoice_balances(ledger: Ledger) -> DataFrame:
    """Return invoices with ``paid_amount`` and ``remaining_amount`` (negative if overpaid)."""
    paid_amount = zero_if_null("paid_amount")
    return ledger.live.invoices.join(
        paid_by_invoice(ledger), INVOICE, "left"
    ).withColumns(
        {
            "payment_count": zero_if_null("payment_count"),
            "paid_amount": paid_amount,
            "remaining_amount": col("total_amount") - paid_amount,
        }
    )


def open_items(ledger: Ledger) -> DataFrame:
    """Return invoices with a positive outstanding balance."""
    return (
        invoice_balances(ledger)
        .where("remaining_amount > 0")
        .withColumn("remaining_amount", col("remaining_amount").cast(MONEY))
    )


def open_balances(ledger: Ledger, items: DataFrame | None = None) -> DataFrame:
    """Return all non-deleted partners with ``open_invoices``, ``open_amount`` and ``oldest_due_date``.

    Overpaid invoices do not reduce the amount. Pass ``items`` to reuse an :func:`open_items` result.
    """
    items = open_items(ledger) if items is None else items
    totals = items.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("open_invoices"),
        F.sum("remaining_amount").alias("open_amount"),
        F.min("due_date").alias("oldest_due_date"),
    )
    partners = ledger.live.partners
    return partners.join(totals, ACCOUNT_KEY, "left").fillna(
        0, ["open_invoices", "open_amount"]
    )


def daily_payments(ledger: Ledger) -> DataFrame:
    """Sum payments into ``paid_that_day``, with one row per invoice and payment date."""
    return ledger.live.payments.groupBy(*INVOICE, "payment_date").agg(
        F.sum("amount_paid").alias("paid_that_day")
    )


def cumulative_payments(ledger: Ledger) -> DataFrame:
    """Add the running total ``paid_so_far`` and previous/next dates to :func:`daily_payments`."""
    invoice_window = Window.partitionBy(*INVOICE).orderBy("payment_date")
    return daily_payments(ledger).withColumns(
        {
            "paid_so_far": F.sum("paid_that_day")
            .over(invoice_window)
            .cast(MONEY_TOTAL),
            "previous_date": lag("payment_date").over(invoice_window),
            "next_date": lead("payment_date").over(invoice_window),
        }
    )


def aggregate_per_invoice(ledger: Ledger, **aggregations: Column) -> DataFrame:
    """Aggregate :func:`cumulative_payments` per invoice, keeping its partner, dates and total."""
    return (
        ledger.live.invoices.join(cumulative_payments(ledger), INVOICE, "left")
        .groupBy(*INVOICE, "partner_id", "invoice_date", "due_date", "total_amount")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def first_fully_paid_date() -> Column:
    """Build an :func:`aggregate_per_invoice` expression for the first date payments cover the total."""
    return F.min(when(col("paid_so_far") >= col("total_amount"), col("payment_date")))


def open_balance_intervals(ledger: Ledger) -> DataFrame:
    """Return the date intervals in which each invoice was open with a constant ``remaining_amount``.

    ``from_day`` is inclusive. ``until_day`` is exclusive, and null for an open-ended interval.
    A payment dated before its invoice takes effect on the invoice date. Intervals let a report
    cover any number of historical dates in a single pass over the ledger.
    """
    intervals = F.expr("""array(
            IF(previous_date IS NULL,
               named_struct('from_day', invoice_date, 'until_day', payment_date,
                            'remaining_amount', total_amount),
               NULL),
            named_struct('from_day', greatest(invoice_date, payment_date), 'until_day', next_date,
                         'remaining_amount', total_amount - paid_so_far))""")
    return (
        ledger.live.invoices.join(cumulative_payments(ledger), INVOICE, "left")
        .select(*INVOICE, "partner_id", "due_date", inline(intervals))
        .where("remaining_amount > 0 AND (until_day IS NULL OR until_day > from_day)")
        .withColumn("remaining_amount", col("remaining_amount").cast(MONEY))
    )


def partner_payments(ledger: Ledger) -> DataFrame:
    """Return payments on non-deleted invoices, each with its invoice's ``partner_id``."""
    return ledger.live.payments.join(
        ledger.live.invoices.select(*INVOICE, "partner_id"), INVOICE
    )


def to_account_entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Union invoices (positive) and partner payments (negative) into signed account entries."""
    invoice_entries = invoices.selectExpr(
        *ACCOUNT_KEY,
        "'INVOICE' AS entry_type",
        "invoice_id AS entry_id",
        "invoice_number AS document_number",
        "invoice_date AS entry_date",
        "total_amount AS signed_amount",
        "created_at",
    )
    payment_entries = payments.selectExpr(
        *ACCOUNT_KEY,
        "'PAYMENT' AS entry_type",
        "payment_id AS entry_id",
        "payment_number AS document_number",
        "payment_date AS entry_date",
        "-amount_paid AS signed_amount",
        "created_at",
        "payment_method",
    )
    return union_by_name([invoice_entries, payment_entries])


def account_entries(ledger: Ledger) -> DataFrame:
    """Convert the whole ledger to signed entries using :func:`to_account_entries`."""
    return to_account_entries(ledger.live.invoices, partner_payments(ledger))
