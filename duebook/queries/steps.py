"""Intermediate job results for debugging and dry runs. Nothing is posted to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.ledger import Ledger
from duebook.operators import balances, intake
from duebook.operators.netting.allocation import allocate, get_netted_statuses
from duebook.operators.netting.requests import (
    NettingPlan,
    validate_requests,
    plan_requests,
)
from duebook.plans.scratch import materialize
from duebook.queries.setting import QUARTER_END, RUN_DAY
from duebook.schema import AP, AR, INVOICE, NETTING_REQUESTS, SUBMISSIONS
from duebook.sources.files import read_ledger, read_table

_PAID_COLUMNS = ["side", "invoice_id", "payment_count", "paid_amount"]


def paid_by_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate non-deleted payments of any date per invoice, omitting invoices with none."""
    return balances.paid_by_invoice(read_ledger(spark, folder)).select(*_PAID_COLUMNS)


def paid_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate non-deleted payments dated on or before ``QUARTER_END`` per invoice."""
    return balances.paid_by_invoice(
        read_ledger(spark, folder).paid_by(QUARTER_END)
    ).select(*_PAID_COLUMNS)


def open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices with an outstanding balance, regardless of their stored status."""
    ledger = read_ledger(spark, folder)
    return balances.with_partner(
        balances.open_items(ledger), ledger, "partner_code"
    ).select(
        "side",
        "invoice_id",
        "invoice_number",
        "partner_code",
        "due_date",
        "remaining_amount",
    )


def resolve_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each submission's partner by type and code; null if there is no match."""
    forms = intake.parse_forms(read_table(spark, folder, SUBMISSIONS))
    resolved = intake.with_partner_ids(read_ledger(spark, folder), forms)
    return resolved.select("submission_id", "partner_id", "tax_code")


def intake_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Return amount, tax and total for submissions that pass form validation; null on overflow."""
    forms = intake.validate_forms(read_table(spark, folder, SUBMISSIONS))
    forms_with_tax = intake.with_tax(forms.where("reject_reason IS NULL"))
    return forms_with_tax.select(
        "submission_id", "amount", "tax_amount", "total_amount"
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return submissions that would be rejected for a duplicate invoice number."""
    submissions = read_table(spark, folder, SUBMISSIONS)
    validated = intake.validate_submissions(read_ledger(spark, folder), submissions)
    return validated.where(col("outcome") == intake.DUPLICATE_NUMBER).select(
        "submission_id", "side", "invoice_number", "partner_id"
    )


def _build_netting_plan(ledger: Ledger, folder: str) -> NettingPlan:
    validated = validate_requests(
        ledger, read_table(ledger.spark, folder, NETTING_REQUESTS)
    )
    return plan_requests(ledger, materialize(validated), RUN_DAY)


def netting_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the account pairs and amounts that the netting requests would offset."""
    offsets = _build_netting_plan(read_ledger(spark, folder), folder).offsets
    return offsets.select("request_id", "customer_id", "supplier_id", "netted_amount")


def _compute_allocations(spark: SparkSession, folder: str, side: str) -> DataFrame:
    allocations = allocate(
        _build_netting_plan(read_ledger(spark, folder), folder), [side]
    )
    return allocations.select(
        "request_id", "invoice_id", "amount_paid", "remaining_after"
    )


def fifo_allocate_ar(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the FIFO allocation of netting requests to customer invoices."""
    return _compute_allocations(spark, folder, AR)


def fifo_allocate_ap(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the FIFO allocation of netting requests to supplier invoices."""
    return _compute_allocations(spark, folder, AP)


def netting_status(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the resulting status of each invoice that the netting requests would pay."""
    ledger = read_ledger(spark, folder)
    statuses = get_netted_statuses(allocate(_build_netting_plan(ledger, folder)))
    return ledger.invoices.join(statuses, INVOICE).selectExpr(
        "side",
        "invoice_id",
        "invoice_number",
        "remaining_after",
        "new_status AS status",
    )
