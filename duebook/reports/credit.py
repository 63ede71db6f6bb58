"""Reports on customer credit limits and late interest. A limit of 0 means no limit is set."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from duebook.functions.money import ratio, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    account_entries,
    filter_active_partners,
    open_items,
    open_balance_intervals,
    with_partner,
)
from duebook.operators.updates import validate_updates
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.scratch import materialize
from duebook.plans.windows import lead, with_window_measures, row_number, lag
from duebook.schema import ACCOUNT_KEY, AR, INVOICE, MONEY, MONEY_TOTAL, PARTNERS, Table


def exposure(ledger: Ledger, day: date) -> DataFrame:
    """Return each customer's open amount, overdue amount and credit limit utilisation."""
    receivables = ledger.only(AR)
    open_balances = (
        open_items(receivables)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("remaining_amount").alias("open_amount"),
            sum_if(col("due_date") < day, "remaining_amount").alias("overdue_amount"),
        )
    )
    limit = when(col("credit_limit") > 0, col("credit_limit"))
    headroom = limit - col("open_amount")
    status = (
        when(limit.isNull(), "NO_LIMIT").when(headroom < 0, "OVER").otherwise("WITHIN")
    )
    customers = (
        receivables.live.partners.join(open_balances, ACCOUNT_KEY, "left")
        .fillna(0, ["open_amount", "overdue_amount"])
        .withColumns(
            {
                "headroom": headroom,
                "utilisation": ratio("open_amount", limit),
                "verdict": status,
            }
        )
        .withColumnRenamed("partner_id", "customer_id")
    )
    return conform_to_schema(
        customers,
        f"customer_id bigint, credit_limit {MONEY}, open_amount {MONEY_TOTAL}, "
        f"overdue_amount {MONEY_TOTAL}, headroom {MONEY_TOTAL}, utilisation double, verdict string",
    )


def breaches(ledger: Ledger, day: date) -> DataFrame:
    """Find contiguous periods up to ``day`` when a customer's balance exceeded its current limit.

    The running balance is invoices minus payments to date, so overpayments reduce it. Entries are
    pre-aggregated by day, so even the largest customer has at most one row per day.
    """
    receivables = ledger.only(AR)
    daily_changes = (
        account_entries(receivables)
        .where(col("entry_date") <= day)
        .groupBy(*ACCOUNT_KEY, "entry_date")
        .agg(F.sum("signed_amount").alias("change"))
    )
    date_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("entry_date")
    end_date = coalesce(date_sub(F.lead("entry_date").over(date_window), 1), lit(day))
    is_over_limit = col("balance") > col("credit_limit")
    breach_periods = (
        with_partner(daily_changes, receivables, "credit_limit")
        .where("credit_limit > 0")
        .withColumns(
            {"balance": F.sum("change").over(date_window), "holds_until": end_date}
        )
        .withColumn("run", count_if(~is_over_limit).over(date_window))
        .where(is_over_limit)
        .groupBy(*ACCOUNT_KEY, "run")
        .agg(
            F.min("entry_date").alias("first_day"),
            F.max("holds_until").alias("last_day"),
            F.max("balance").alias("peak_balance"),
        )
        .withColumns(
            {
                "customer_id": col("partner_id"),
                "day_count": datediff("last_day", "first_day") + 1,
                "is_ongoing": col("last_day") == day,
            }
        )
    )
    return conform_to_schema(
        breach_periods,
        "customer_id bigint, first_day date, last_day date, day_count bigint, "
        f"peak_balance {MONEY_TOTAL}, is_ongoing boolean",
    )


def late_interest(ledger: Ledger, day: date, annual_rate: Decimal) -> DataFrame:
    """Compute simple interest on each receivable for every overdue day up to ``day``.

    Interest accrues on the end-of-day balance, so a partial payment reduces it from the payment
    date. Uses a 365-day year and rounds once per invoice, half up.
    """
    receivables = ledger.only(AR)
    accrual_start = greatest("from_day", date_add("due_date", 1))
    overdue_days = datediff(least("until_day", date_add(lit(day), 1)), accrual_start)
    balance_days = F.sum(col("remaining_amount") * overdue_days).cast(MONEY_TOTAL)
    accruals = (
        open_balance_intervals(receivables)
        .where(overdue_days > 0)
        .groupBy(*INVOICE, "partner_id")
        .agg(
            F.sum(overdue_days).alias("days_charged"),
            (balance_days * annual_rate / 365).alias("interest_amount"),
            bool_or(isnull("until_day") | (col("until_day") > day)).alias(
                "is_accruing"
            ),
        )
    )
    return conform_to_schema(
        filter_active_partners(accruals, receivables).withColumnRenamed(
            "partner_id", "customer_id"
        ),
        f"invoice_id bigint, customer_id bigint, days_charged bigint, interest_amount {MONEY}, "
        "is_accruing boolean",
    )


def limit_history(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's credit limit, starting from the stored value.

    Deleted customers are included. Among a customer's updates with the same timestamp, the highest
    ``update_id`` is kept. An update that leaves the limit unchanged does not create a version.
    """
    customer_table = Table(AR, PARTNERS)
    limit_updates = updates.where(
        f"table_name = '{customer_table.name}' AND new_credit_limit IS NOT NULL"
    )
    changes = (
        validate_updates(ledger, limit_updates, [customer_table])
        .where("refusal IS NULL")
        .groupBy(
            col("row_id").alias("customer_id"), col("changed_at").alias("valid_from")
        )
        .agg(max_by("new_credit_limit", "update_id").alias("credit_limit"))
    )
    stored_limits = ledger.table(customer_table).select("customer_id", "credit_limit")
    # The stored limit has a null valid_from, so it sorts first.
    timeline = with_window_measures(
        materialize(union_by_name([stored_limits, changes])),
        ["customer_id"],
        ["valid_from"],
        in_force=lag(col("credit_limit")),
    )
    versions = with_window_measures(
        materialize(timeline.where("in_force IS DISTINCT FROM credit_limit")),
        ["customer_id"],
        ["valid_from"],
        version_no=row_number(),
        valid_to=lead(col("valid_from")),
    )
    return conform_to_schema(
        versions,
        f"customer_id bigint, version_no bigint, credit_limit {MONEY}, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz",
    )
