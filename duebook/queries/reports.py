"""Reports on positions, history, credit and cash."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import Period
from duebook.operators.reminders import DUE_SOON_DAYS
from duebook.queries.setting import ALL_DAYS, CLOSED_MONTHS, RUN_DAY
from duebook.reports import behaviour, cash, credit, history, positions
from duebook.schema import AR
from duebook.sources.files import read_ledger

LATE_INTEREST_RATE = Decimal("0.10")


def open_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outstanding balance of each customer and supplier."""
    return positions.partner_balances(read_ledger(spark, folder))


def aged_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partner's open amount by aging bucket."""
    return positions.aged_trial_balance(read_ledger(spark, folder), RUN_DAY)


def aging_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return open receivables and payables per aging bucket and in total."""
    return positions.aging_summary(read_ledger(spark, folder), RUN_DAY)


def top_overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers by overdue amount in each aging bucket."""
    return positions.top_overdue_customers(read_ledger(spark, folder, [AR]), RUN_DAY)


def balance_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all partners by open amount to show balance concentration."""
    return positions.balance_concentration(read_ledger(spark, folder))


def partner_statement(spark: SparkSession, folder: str) -> DataFrame:
    """List each partner's invoices and payments in date order with a running balance."""
    return positions.partner_statements(read_ledger(spark, folder))


def overpayment_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Propose reallocations of each partner's overpayments to its open invoices."""
    return positions.overpayment_moves(read_ledger(spark, folder))


def aging_month_end_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end aging snapshots over two years."""
    return history.month_end_trend(read_ledger(spark, folder), CLOSED_MONTHS)


def aging_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute roll rates of open receivables between aging buckets at consecutive month ends."""
    return history.roll_rates(read_ledger(spark, folder, [AR]), CLOSED_MONTHS)


def daily_open_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and overdue receivables and payables for each calendar day."""
    return history.daily_open_balance(read_ledger(spark, folder), ALL_DAYS)


def balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partner's monthly rollforward: opening, invoiced, paid, netted and closing."""
    return history.rollforward(read_ledger(spark, folder), RUN_DAY)


def days_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days sales outstanding (DSO) and days payables outstanding (DPO) per month end."""
    return history.days_outstanding(read_ledger(spark, folder), CLOSED_MONTHS)


def backdated_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return restatements of previously reported month ends caused by backdated entries."""
    return history.restatements(read_ledger(spark, folder), CLOSED_MONTHS)


def credit_limit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's outstanding balance with its credit limit."""
    return credit.exposure(read_ledger(spark, folder, [AR]), RUN_DAY)


def credit_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period in which a customer's balance exceeded its credit limit."""
    return credit.breaches(read_ledger(spark, folder, [AR]), RUN_DAY)


def late_payment_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interest accrued on each late receivable at 10% per year."""
    return credit.late_interest(
        read_ledger(spark, folder, [AR]), RUN_DAY, LATE_INTEREST_RATE
    )


def payment_run_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate month-to-date cash receipts to payables that are overdue or due soon."""
    ledger = read_ledger(spark, folder)
    budget = cash.cash_received(ledger, Period(RUN_DAY.replace(day=1), RUN_DAY))
    return cash.payment_run(ledger, RUN_DAY + timedelta(days=DUE_SOON_DAYS), budget)


def cash_due_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts and disbursements due in each of the next 13 weeks."""
    return cash.due_schedule(read_ledger(spark, folder), RUN_DAY)


def payments_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate receipts and disbursements by month and payment method, with subtotals."""
    return cash.payments_by_method(read_ledger(spark, folder))


def collection_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative collection rate of each monthly invoice cohort by months elapsed."""
    return cash.collection_cohorts(read_ledger(spark, folder, [AR]), CLOSED_MONTHS.last)


def tax_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly tax on sales and purchases, with the year-to-date net."""
    return cash.tax_summary(read_ledger(spark, folder))


def payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment timeliness metrics for each customer and supplier."""
    return behaviour.payment_behaviour(read_ledger(spark, folder), RUN_DAY)


def days_to_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and upper percentiles of days to settle, by month and overall."""
    return behaviour.days_to_pay_quantiles(read_ledger(spark, folder), RUN_DAY)


def active_partners_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, for each day, the distinct partners invoiced in the trailing 30 and 90 days."""
    return behaviour.active_partners(read_ledger(spark, folder), ALL_DAYS)
