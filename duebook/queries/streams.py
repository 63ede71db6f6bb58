"""Streaming jobs, each run to completion over a replay of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from duebook.jobs.intake import submission_outcomes
from duebook.jobs.maintenance import APPLIED_UPDATES
from duebook.jobs.netting import get_netting_payments
from duebook.operators.updates import get_updated_rows
from duebook.plans.frames import conform_to_schema
from duebook.plans.scratch import new_scratch_folder
from duebook.queries.setting import RUN_TIME, new_ledger_store, new_store
from duebook.schema import (
    AP,
    AR,
    INVOICE,
    INVOICES,
    MONEY,
    NETTING_REQUESTS,
    PAYMENTS,
    SUBMISSIONS,
    UPDATES,
    Feed,
    Table,
)
from duebook.sources.files import read_table
from duebook.sources.store import TableStore
from duebook.streaming import alerts, feeds, live_tables
from duebook.streaming.replay import replay
from duebook.streaming.runner import StreamRunner


def _create_runner(store: TableStore) -> StreamRunner:
    folder = new_scratch_folder(store.spark, "stream")
    return StreamRunner(
        store, f"{folder}/inbox", f"{folder}/checkpoint", clock=lambda: RUN_TIME
    )


def _read_tables(
    spark: SparkSession, folder: str, *sources: Feed | Table
) -> dict[Feed | Table, DataFrame]:
    return {source: read_table(spark, folder, source) for source in sources}


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))


def ingest_invoices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of invoice submissions and return the outcome of each."""
    runner = _create_runner(new_ledger_store(spark, folder))
    tables = _read_tables(spark, folder, SUBMISSIONS)
    result = replay(runner, feeds.start_intake, tables, col("submission_id"))
    return submission_outcomes(result).select(
        "submission_id", "outcome", "total_amount"
    )


def netting_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process a stream of netting requests and return the invoices that received a payment."""
    runner = _create_runner(new_ledger_store(spark, folder))
    tables = _read_tables(spark, folder, NETTING_REQUESTS)
    result = replay(runner, feeds.start_netting, tables, col("request_id"))
    netting_totals = (
        get_netting_payments(result)
        .groupBy(*INVOICE)
        .agg(
            F.sum("amount_paid").alias("netted_amount"),
            count("*").alias("payment_count"),
            F.min("remaining_after").alias("remaining_amount"),
        )
    )
    return conform_to_schema(
        result.ledger().written_at(RUN_TIME).invoices.join(netting_totals, INVOICE),
        f"side string, invoice_id bigint, netted_amount {MONEY}, payment_count bigint, "
        f"remaining_amount {MONEY}, status string",
    )


def ledger_updates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a stream of keyed updates and return the affected rows."""
    runner = _create_runner(new_ledger_store(spark, folder))
    tables = _read_tables(spark, folder, UPDATES)
    result = replay(runner, feeds.start_updates, tables, col("update_id"))
    ledger_changes = result.ledger().written_at(RUN_TIME)
    return get_updated_rows(ledger_changes, result.read(APPLIED_UPDATES)).drop(
        "updated_at"
    )


def invoice_balances_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each receivable's balance from the invoice and payment streams."""
    tables = _read_tables(spark, folder, Table(AR, INVOICES), Table(AR, PAYMENTS))
    runner = _create_runner(new_store(spark))
    result = replay(
        runner, live_tables.start_balances, tables, _epoch_day("created_at")
    )
    balances = result.read(live_tables.LIVE_BALANCES).where("total_amount IS NOT NULL")
    return conform_to_schema(
        balances.withColumnRenamed("partner_id", "customer_id"),
        f"invoice_id bigint, customer_id bigint, payment_count bigint, paid_amount {MONEY}, "
        f"remaining_amount {MONEY}, settled_on date",
    )


def daily_cash_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update daily cash inflows and outflows from the payment streams."""
    tables = _read_tables(spark, folder, Table(AR, PAYMENTS), Table(AP, PAYMENTS))
    runner = _create_runner(new_store(spark))
    result = replay(
        runner, live_tables.start_daily_cash, tables, _epoch_day("created_at")
    )
    return result.read(live_tables.DAILY_CASH)


def credit_limit_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever an incoming invoice takes a customer over its credit limit."""
    tables = _read_tables(spark, folder, Table(AR, INVOICES), Table(AR, PAYMENTS))
    runner = _create_runner(new_ledger_store(spark, folder))
    ledger = replay(
        runner, alerts.start_credit_alerts, tables, _epoch_day("created_at")
    ).ledger([AR])
    return runner.store.apply(alerts.release_waiting, ledger).read(alerts.ALERT_OUTBOX)
