"""Netting of receivables against payables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.netting import (
    VALID_REQUESTS,
    get_netting_payments,
    net_requests,
    net_single_pairs,
)
from duebook.operators.netting import companies
from duebook.operators.netting.allocation import (
    compare_invoice_balances,
    build_settlement_queue,
)
from duebook.operators.netting.requests import (
    validate_requests,
    plan_requests,
    get_request_outcomes,
    get_requested_accounts,
)
from duebook.plans.scratch import materialize
from duebook.queries.setting import RUN_DAY, RUN_TIME, new_ledger_store
from duebook.schema import NETTING_REQUESTS
from duebook.sources.files import read_ledger, read_table
from duebook.sources.store import Run, Version


def _run_netting(spark: SparkSession, folder: str) -> Version:
    requests = read_table(spark, folder, NETTING_REQUESTS)
    run = Run("netting", RUN_TIME.isoformat())
    return new_ledger_store(spark, folder).apply(
        net_requests, requests, RUN_TIME, run=run
    )


def process_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Process the netting requests and return the payments posted to AR and AP."""
    return get_netting_payments(_run_netting(spark, folder)).select(
        "request_id",
        "side",
        "invoice_id",
        "payment_number",
        "payment_date",
        "amount_paid",
        "payment_method",
        "reference_number",
        "new_status",
    )


def netting_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's outcome (rejected, nothing to offset or netted) and netted amount."""
    ledger = read_ledger(spark, folder)
    validated = materialize(
        validate_requests(ledger, read_table(spark, folder, NETTING_REQUESTS))
    )
    return get_request_outcomes(validated, plan_requests(ledger, validated, RUN_DAY))


def netting_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Process the requests and compare the partners' invoice balances before and after netting."""
    version = _run_netting(spark, folder)
    accounts = get_requested_accounts(version.read(VALID_REQUESTS))
    return compare_invoice_balances(
        read_ledger(spark, folder), version.ledger(), accounts
    )


def net_all_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Net every company with one account on each side and return the posted payments."""
    return get_netting_payments(
        new_ledger_store(spark, folder).apply(net_single_pairs, RUN_TIME)
    ).select(
        "side",
        "invoice_id",
        "customer_id",
        "supplier_id",
        "amount_paid",
        "remaining_after",
        "new_status",
        "reference_number",
    )


def fifo_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partner's open invoices in FIFO settlement order."""
    return build_settlement_queue(read_ledger(spark, folder))


def netting_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer-supplier pairs belonging to the same company, with their nettable amounts."""
    return companies.find_matching_pairs(read_ledger(spark, folder))


def net_multi_account_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the netting steps for companies with three or more accounts."""
    return companies.plan_multi_account_steps(read_ledger(spark, folder))


def net_position_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's receivable and payable balances across all its accounts."""
    return companies.net_positions(read_ledger(spark, folder))
