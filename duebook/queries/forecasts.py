"""Model queries. Forecasts are backtested from a past cutoff, so results include actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.models import allowance, anomalies, cashflow, lateness, segments
from duebook.queries.setting import CLOSED_MONTHS, QUARTER_END, RUN_DAY
from duebook.schema import AP, AR
from duebook.sources.files import read_ledger

TRAINING_CUTOFF = date(2026, 1, 31)
CASH_CUTOFF = date(2026, 4, 30)
# The last due date whose 30-day grace period ended before the run date.
LAST_EVALUATED_DUE_DATE = date(2026, 6, 26)


def bad_debt_allowance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much of the open receivables will remain unpaid after one year."""
    return allowance.bad_debt_allowance(read_ledger(spark, folder, [AR]), CLOSED_MONTHS)


def late_payment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each new customer invoice is unpaid 30 days past due."""
    ledger = read_ledger(spark, folder, [AR])
    return lateness.late_payment_risk(
        ledger, TRAINING_CUTOFF, due_by=LAST_EVALUATED_DUE_DATE
    )


def payment_date_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict when each new customer invoice will be settled, in days relative to its due date."""
    ledger = read_ledger(spark, folder, [AR]).paid_by(RUN_DAY)
    return lateness.payment_date_forecast(ledger, TRAINING_CUTOFF, dated_by=QUARTER_END)


def open_items_cash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weekly cash inflows and outflows from open invoices over eight weeks."""
    return cashflow.open_items_forecast(read_ledger(spark, folder), CASH_CUTOFF)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into four segments by volume, invoice size and payment history."""
    return segments.customer_segments(read_ledger(spark, folder, [AR]), RUN_DAY)


def payables_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank supplier invoices by an anomaly score based on amount, timing, terms and method."""
    return anomalies.payables_anomaly_scores(read_ledger(spark, folder, [AP]))
