"""Convert invoices and payments to double-entry postings. Debits are positive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from duebook.ledger import Ledger
from duebook.operators.balances import (
    invoice_balances,
    filter_active_partners,
    partner_payments,
)
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.schema import AR, MONEY_TOTAL, NETTING

# General ledger accounts as (AR, AP) pairs.
_CONTROL_ACCOUNTS = ("RECEIVABLES", "PAYABLES")
_TAX_ACCOUNTS = ("OUTPUT_TAX", "INPUT_TAX")
_TRADE_ACCOUNTS = ("SALES", "PURCHASES")


def postings(ledger: Ledger) -> DataFrame:
    """Return one posting per invoice or payment and affected account, filtered as for aging.

    A customer invoice debits its total to the control account and credits tax and sales. A receipt
    credits the control account and debits cash, netting or the bank. Payables reverse the signs.
    """
    total = col("total_amount")
    tax = col("tax_amount")
    paid = col("amount_paid")
    method = col("payment_method")
    payment_account = (
        when(method == "Cash", "CASH")
        .when(method == NETTING, "NETTING")
        .otherwise("BANK")
    )
    control_account, tax_account, trade_account = (
        _by_side(*accounts)
        for accounts in (_CONTROL_ACCOUNTS, _TAX_ACCOUNTS, _TRADE_ACCOUNTS)
    )
    invoices = _build_entries(
        ledger.live.invoices,
        "invoice",
        (control_account, total),
        (tax_account, -tax),
        (trade_account, tax - total),
    )
    payments = _build_entries(
        partner_payments(ledger),
        "payment",
        (control_account, -paid),
        (payment_account, paid),
    )
    lines = filter_active_partners(union_by_name([invoices, payments]), ledger).select(
        "*", inline("legs")
    )
    return conform_to_schema(
        lines.where("signed_amount != 0"),
        "side string, entry_type string, entry_id bigint, account string, entry_date date, "
        f"partner_id bigint, signed_amount {MONEY_TOTAL}",
    )


def find_journal_discrepancies(journal: DataFrame, ledger: Ledger) -> DataFrame:
    """Find unbalanced entries and sides whose control account does not reconcile with aging."""
    balances = filter_active_partners(invoice_balances(ledger), ledger)
    control_postings = journal.where(col("account").isin(*_CONTROL_ACCOUNTS)).select(
        "side", "signed_amount"
    )
    remaining = col("remaining_amount")
    negated_balances = balances.select(
        "side", _by_side(-remaining, remaining).alias("signed_amount")
    )
    grouped = union_by_name([journal, control_postings, negated_balances]).groupBy(
        "entry_id", "entry_type", "side"
    )
    return grouped.agg(F.sum("signed_amount").alias("difference")).where(
        "difference != 0"
    )


def _by_side(receivable: Column | str, payable: Column | str) -> Column:
    return when(col("side") == AR, receivable).otherwise(payable)


def _build_entries(
    df: DataFrame, entry_type: str, *legs: tuple[Column, Column]
) -> DataFrame:
    signed_legs = (
        struct(
            account.alias("account"), _by_side(amount, -amount).alias("signed_amount")
        )
        for account, amount in legs
    )
    return df.select(
        "side",
        "partner_id",
        lit(entry_type.upper()).alias("entry_type"),
        col(f"{entry_type}_id").alias("entry_id"),
        col(f"{entry_type}_date").alias("entry_date"),
        array(*signed_legs).alias("legs"),
    )
