"""Audit queries that detect errors, duplicates and related accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import identity
from duebook.reports import audit
from duebook.schema import AR
from duebook.sources.files import read_ledger

FIRST_SAMPLE_POINT = 37_000_000
SAMPLE_INTERVAL = 100_000_000


def ledger_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count violating rows per table and rule type; all counts are 0 for a valid ledger."""
    return audit.integrity_summary(read_ledger(spark, folder))


def ledger_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid invoices that still need review, and amounts hidden by soft deletes."""
    return audit.ledger_exceptions(read_ledger(spark, folder))


def netting_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each past offset posted the same amount to AR and AP."""
    return audit.netting_reconciliation(read_ledger(spark, folder))


def duplicate_payment_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate payments."""
    return audit.duplicate_payments(read_ledger(spark, folder))


def duplicate_bill_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate bills entered under different invoice numbers."""
    return audit.duplicate_bills(read_ledger(spark, folder))


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find sequence gaps in each series of sales invoice numbers."""
    return audit.number_gaps(read_ledger(spark, folder, [AR]))


def unusual_invoice_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices with unusually large amounts for their partner."""
    return audit.unusual_amounts(read_ledger(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of open invoices for balance confirmation."""
    ledger = read_ledger(spark, folder)
    return audit.monetary_unit_sample(ledger, FIRST_SAMPLE_POINT, SAMPLE_INTERVAL)


def similar_partner_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match customer and supplier accounts by name."""
    return identity.similar_names(read_ledger(spark, folder))


def related_partner_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by tax code, email or phone, and report each group's exposure."""
    return identity.related_groups(read_ledger(spark, folder))
