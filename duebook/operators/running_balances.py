"""Maintain invoice balance tables incrementally, without a full recompute.

Payments that arrive before their invoice are held in a row with a null ``total_amount``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from duebook.functions.money import zero_if_null
from duebook.ledger import Ledger
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.schema import INVOICE, MONEY, MONEY_TOTAL

_COMMON_SCHEMA = (
    f"side string, invoice_id bigint, partner_id bigint, total_amount {MONEY}, "
    f"payment_count bigint, paid_amount {MONEY_TOTAL}, remaining_amount {MONEY_TOTAL}"
)
BALANCES_SCHEMA = (
    f"{_COMMON_SCHEMA}, last_payment_date date, invoice_entered_at timestamp_ntz, "
    "last_entered_at timestamp_ntz"
)
SETTLEMENTS_SCHEMA = (
    f"{_COMMON_SCHEMA}, settled_on date, "
    f"days array<struct<payment_date date, payment_count bigint, paid_amount {MONEY_TOTAL}>>"
)


def _compute_invoice_deltas(df: DataFrame, is_payment: Column) -> DataFrame:
    """Compute each row's delta to its invoice in one pass over unioned invoices and payments."""
    return df.where("NOT is_deleted").select(
        *INVOICE,
        "partner_id",
        "total_amount",
        when(is_payment, col("payment_date")).alias("payment_date"),
        when(is_payment, 1).cast("bigint").alias("payment_count"),
        when(is_payment, col("amount_paid")).alias("paid_amount"),
        when(is_payment, None).otherwise(col("created_at")).alias("invoice_entered_at"),
        col("created_at").alias("last_entered_at"),
    )


def _get_affected_rows(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    return existing.join(deltas.select(*INVOICE).distinct(), INVOICE, "left_semi")


def _merge_aggregations(*extra_max_columns: str) -> list[Column]:
    return [
        *(
            F.max(name).alias(name)
            for name in ("partner_id", "total_amount", *extra_max_columns)
        ),
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("payment_count", "paid_amount")
        ),
    ]


def compute_invoice_balances(ledger: Ledger, invoice_keys: DataFrame) -> DataFrame:
    """Compute ``BALANCES_SCHEMA`` rows for ``invoice_keys`` from their full payment history."""
    payments = ledger.payments.withColumn("is_payment", lit(True))
    transactions = union_by_name(
        df.join(invoice_keys, INVOICE, "left_semi")
        for df in (ledger.invoices, payments)
    )
    balances = (
        _compute_invoice_deltas(transactions, col("is_payment"))
        .withColumnRenamed("payment_date", "last_payment_date")
        .groupBy(*INVOICE)
        .agg(
            *_merge_aggregations(
                "last_payment_date", "invoice_entered_at", "last_entered_at"
            )
        )
        .withColumn("remaining_amount", expr("total_amount - paid_amount"))
    )
    return conform_to_schema(balances, BALANCES_SCHEMA)


def merge_settlements(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ``SETTLEMENTS_SCHEMA`` rows to upsert for new invoices and payments.

    ``batch`` is the union of both; payments are the rows with a non-null ``payment_id``.

    Each result row stores its payments as daily totals. That is enough to recompute ``settled_on``
    when a backdated payment arrives, and bounds the row size by the number of calendar days.
    """
    deltas = _compute_invoice_deltas(batch, isnotnull("payment_id"))
    existing_daily_totals = _get_affected_rows(existing, deltas).select(
        *INVOICE, "partner_id", "total_amount", inline_outer("days")
    )
    daily_total = when(
        isnotnull("payment_date"),
        struct("payment_date", "payment_count", "paid_amount"),
    )
    balances = (
        union_by_name([existing_daily_totals, deltas])
        .groupBy(*INVOICE, "payment_date")
        .agg(*_merge_aggregations())
        .groupBy(*INVOICE)
        .agg(
            *_merge_aggregations(), sort_array(collect_list(daily_total)).alias("days")
        )
        .withColumns(
            {
                "remaining_amount": expr("total_amount - paid_amount"),
                "settled_on": _first_fully_paid_date(col("days"), col("total_amount")),
            }
        )
    )
    return conform_to_schema(balances, SETTLEMENTS_SCHEMA)


def _first_fully_paid_date(daily_totals: Column, total_amount: Column) -> Column:
    acc_type = f"struct<paid {MONEY_TOTAL}, covered_on date>"

    def accumulate(acc: Column, daily_total: Column) -> Column:
        paid = acc.paid + daily_total.paid_amount
        covered_on = coalesce(
            acc.covered_on, when(paid >= total_amount, daily_total.payment_date)
        )
        return struct(paid, covered_on).cast(acc_type)

    return aggregate(
        daily_totals, struct(lit(0), lit(None)).cast(acc_type), accumulate
    ).covered_on
