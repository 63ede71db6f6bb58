"""Ingestion of submitted invoice forms and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.jobs import payments
from duebook.jobs.intake import (
    ingest_submissions,
    ingested_invoices,
    submission_outcomes,
)
from duebook.operators.intake import validate_forms
from duebook.queries.setting import RUN_TIME, new_ledger_store
from duebook.schema import FORM_FIELDS, INVOICES, PAYMENTS, SUBMISSIONS, load_feed
from duebook.sources.files import read_table
from duebook.sources.store import Run, Version


def intake_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and parse each form and report its first failed rule, without reading the ledger."""
    decimal_cols = {
        name: col(name).try_cast("decimal(24,6)") for name in ("amount", "tax_rate")
    }
    forms = validate_forms(read_table(spark, folder, SUBMISSIONS))
    return forms.withColumns(decimal_cols).select(
        "submission_id", *FORM_FIELDS, "reject_reason"
    )


def _run_ingestion(spark: SparkSession, folder: str) -> Version:
    submissions = read_table(spark, folder, SUBMISSIONS)
    run = Run("intake", RUN_TIME.isoformat())
    return new_ledger_store(spark, folder).apply(
        ingest_submissions, submissions, RUN_TIME, run=run
    )


def ingest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid forms as invoices and return the outcome of each submission."""
    return submission_outcomes(_run_ingestion(spark, folder))


def intake_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid forms as invoices and return the inserted ledger rows."""
    return ingested_invoices(_run_ingestion(spark, folder)).select(
        "side", *INVOICES.columns
    )


def record_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Record the payment feed against existing invoices and return the outcome of each line."""
    lines = read_table(spark, folder, load_feed(PAYMENTS))
    version = new_ledger_store(spark, folder).apply(
        payments.record_payments, lines, RUN_TIME
    )
    return payments.payment_outcomes(version)
