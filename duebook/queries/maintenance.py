"""Ledger updates and derived table refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from duebook.functions.dates import timestamp_ntz_lit
from duebook.jobs import maintenance as jobs
from duebook.jobs.close import close_day
from duebook.ledger import Ledger
from duebook.operators.updates import get_updated_rows
from duebook.plans.frames import conform_to_schema
from duebook.plans.scratch import new_scratch_folder
from duebook.queries.setting import (
    MONTH_START,
    RUN_TIME,
    entered_before_this_month,
    new_ledger_store,
    new_store,
)
from duebook.schema import (
    ACCOUNT_KEY,
    AR,
    INVOICE,
    INVOICES,
    MONEY,
    PARTNERS,
    PAYMENTS,
    UPDATES,
    load_feed,
)
from duebook.sources.files import read_ledger, read_table
from duebook.sources.store import Draft, build_inserts


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run updates, ingestion, netting, aging and reminders; return the day's totals by bucket."""
    return close_day(spark, folder, new_scratch_folder(spark, "close"), RUN_TIME)


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge changes into the six ledger tables by key and return the updated rows."""
    changes = read_table(spark, folder, UPDATES)
    version = new_ledger_store(spark, folder).apply(
        jobs.apply_updates, changes, RUN_TIME
    )
    return get_updated_rows(
        version.ledger().written_at(RUN_TIME), version.read(jobs.APPLIED_UPDATES)
    )


def upsert_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the input partners by code and return all partners in the resulting ledger."""
    lines = read_table(spark, folder, load_feed(PARTNERS))
    version = new_ledger_store(spark, folder).apply(
        jobs.upsert_partners, lines, RUN_TIME
    )
    partners = version.ledger().partners.drop("credit_limit")
    return (
        partners.join(version.read(jobs.UPSERTED_PARTNERS), ACCOUNT_KEY, "left")
        .fillna("UNCHANGED", "merge_action")
        .select(*partners.columns, "merge_action")
    )


def merge_duplicate_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate accounts, reassign their invoices and return the affected accounts."""
    version = new_ledger_store(spark, folder).apply(
        jobs.merge_duplicate_partners, RUN_TIME
    )
    return version.read(jobs.MERGED_PARTNERS)


def repair_invoice_status(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute stale statuses from payments and return the updated invoices."""
    version = new_ledger_store(spark, folder).apply(jobs.repair_statuses, RUN_TIME)
    updated = version.ledger().written_at(RUN_TIME)
    invoices = updated.invoices.join(version.read(jobs.STATUS_REPAIRS), INVOICE)
    return conform_to_schema(
        invoices.withColumnRenamed("status", "new_status"),
        f"side string, invoice_id bigint, total_amount {MONEY}, paid_amount {MONEY}, "
        "old_status string, new_status string, updated_at timestamp_ntz",
    )


def refresh_invoice_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Write balances as of the start of the month, then incrementally merge later entries."""
    ledger = read_ledger(spark, folder)
    store = new_store(spark)

    def ingest_batch(draft: Draft, batch: Ledger) -> None:
        draft.write(
            *build_inserts(INVOICES, batch.invoices),
            *build_inserts(PAYMENTS, batch.payments),
        )
        jobs.refresh_balances(draft)

    store.apply(ingest_batch, ledger.where(entered_before_this_month()))
    version = store.apply(
        ingest_batch, ledger.where(~entered_before_this_month().eqNullSafe(True))
    )
    balances = version.read(jobs.INVOICE_BALANCES)
    merge_action = (
        when(col("invoice_entered_at") >= timestamp_ntz_lit(MONTH_START), "INSERTED")
        .when(col("last_entered_at") >= timestamp_ntz_lit(MONTH_START), "UPDATED")
        .otherwise("UNCHANGED")
    )
    return conform_to_schema(
        balances.where("total_amount IS NOT NULL").withColumn(
            "merge_action", merge_action
        ),
        f"side string, invoice_id bigint, paid_amount {MONEY}, remaining_amount {MONEY}, "
        "last_payment_date date, merge_action string",
    )


def credit_limit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each customer's credit limit history with validity periods (SCD Type 2)."""
    inputs = read_ledger(spark, folder, [AR]), read_table(spark, folder, UPDATES)
    version = new_store(spark).apply(jobs.record_limit_history, *inputs)
    return version.read(jobs.CREDIT_LIMIT_HISTORY)
