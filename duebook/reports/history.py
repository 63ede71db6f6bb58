"""Historical open balances, reconstructed for many as-of dates in one pass.

Each as-of date includes only the invoices and payments dated on or before it. The current
soft-delete flags apply to all dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
)

from duebook.functions.aging import SETTLED, aging_bucket, overdue_days
from duebook.functions.dates import (
    Period,
    ascending_sequence,
    month_start,
    calendar_months_between,
)
from duebook.functions.money import ratio, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    account_entries,
    filter_active_partners,
    open_balance_intervals,
    without_deleted_partners,
)
from duebook.plans.frames import conform_to_schema, union_by_name, zero_fill
from duebook.schema import ACCOUNT_KEY, AR, INVOICE, MONEY, MONEY_TOTAL, NETTING, SIDES

SALES_WINDOW_DAYS = 90

_VIEWS = ("reported", "restated")


def _explode_month_ends(
    df: DataFrame, start: Column, end: Column, period: Period
) -> DataFrame:
    """Explode each row into one row per ``month_end`` of the period within ``[start, end)``."""
    period_start = lit(period.first)
    stop = least(end, lit(period.last + timedelta(days=1)))
    offsets = ascending_sequence(
        calendar_months_between(greatest(start, period_start), period_start),
        calendar_months_between(stop, period_start) - 1,
    )
    return (
        df.withColumn("month_offset", explode(offsets))
        .withColumn("month_end", last_day(add_months(period_start, "month_offset")))
        .drop("month_offset")
    )


def _open_at_month_ends(ledger: Ledger, period: Period) -> DataFrame:
    snapshots = _explode_month_ends(
        open_balance_intervals(ledger), col("from_day"), col("until_day"), period
    )
    return snapshots.withColumn("aging_bucket", aging_bucket(col("month_end")))


def month_end_trend(ledger: Ledger, period: Period) -> DataFrame:
    """Aggregate open invoices, partners and amount by side, month end and aging bucket."""
    group_cols = ["month_end", "aging_bucket"]
    by_partner = (
        _open_at_month_ends(without_deleted_partners(ledger), period)
        .groupBy(*ACCOUNT_KEY, *group_cols)
        .agg(count("*").alias("invoices"), F.sum("remaining_amount").alias("amount"))
    )
    return by_partner.groupBy("side", *group_cols).agg(
        F.sum("invoices").alias("open_invoices"),
        count("*").alias("partner_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("open_amount"),
    )


def bucket_moves(ledger: Ledger, period: Period) -> DataFrame:
    """Aggregate open receivables by month end, ``from_bucket`` and next month's ``to_bucket``.

    ``to_bucket`` is ``Paid`` for invoices no longer open, and null at the period's last month end.
    """
    invoice_window = Window.partitionBy(*INVOICE).orderBy("month_end")
    next_month_end = last_day(date_add("month_end", 1))
    to_bucket = when(
        lead("month_end").over(invoice_window) == next_month_end,
        lead("aging_bucket").over(invoice_window),
    ).when(next_month_end <= period.last, SETTLED)
    return (
        _open_at_month_ends(without_deleted_partners(ledger.only(AR)), period)
        .withColumn("to_bucket", to_bucket)
        .groupBy("month_end", col("aging_bucket").alias("from_bucket"), "to_bucket")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("remaining_amount").alias("opening_amount"),
        )
    )


def roll_rates(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the share of each bucket's balance that rolled to each bucket the following month."""
    bucket_total = F.sum("opening_amount").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        bucket_moves(ledger, period)
        .where("to_bucket IS NOT NULL")
        .withColumn("roll_rate", ratio("opening_amount", bucket_total))
    )


def daily_open_balance(ledger: Ledger, period: Period) -> DataFrame:
    """Return open and overdue invoice counts and amounts per side for every day of the period.

    Each balance interval emits a positive delta on its start date and a negative one on its end
    date. Balances are running sums of these deltas, which avoids exploding each invoice into one
    row per open day.
    """
    overdue_start = "greatest(from_day, date_add(due_date, 1))"
    deltas = expr(f"""array(
            named_struct('day', from_day, 'open', 1, 'overdue', 0),
            named_struct('day', least({overdue_start}, until_day), 'open', 0, 'overdue', 1),
            named_struct('day', until_day, 'open', -1, 'overdue', -1))""")
    measures = {
        "open_invoices": col("open"),
        "open_amount": col("open") * col("remaining_amount"),
        "overdue_invoices": col("overdue"),
        "overdue_amount": col("overdue") * col("remaining_amount"),
    }
    daily_deltas = (
        open_balance_intervals(without_deleted_partners(ledger))
        .select("side", "remaining_amount", inline(deltas))
        .where(col("day") <= period.last)
        .groupBy("side", greatest("day", lit(period.first)).alias("report_day"))
        .agg(*(F.sum(delta).alias(name) for name, delta in measures.items()))
    )
    cumulative_window = Window.partitionBy("side").orderBy("report_day")
    return conform_to_schema(
        zero_fill(
            daily_deltas, side=lit(list(SIDES)), report_day=period.days()
        ).withColumns({name: F.sum(name).over(cumulative_window) for name in measures}),
        f"side string, report_day date, open_invoices bigint, open_amount {MONEY_TOTAL}, "
        f"overdue_invoices bigint, overdue_amount {MONEY_TOTAL}",
    )


def days_outstanding(ledger: Ledger, period: Period) -> DataFrame:
    """Compute month-end days sales/payables outstanding (DSO/DPO) from trailing invoice totals."""
    active_ledger = without_deleted_partners(ledger)
    remaining = col("remaining_amount")
    open_amounts = _open_at_month_ends(active_ledger, period).select(
        "side",
        "month_end",
        remaining.alias("open_amount"),
        (remaining * overdue_days(col("month_end"))).alias("overdue_weight"),
    )
    invoiced_amounts = _explode_month_ends(
        active_ledger.live.invoices.groupBy("side", "invoice_date").agg(
            F.sum("total_amount").alias("invoiced_90_days")
        ),
        col("invoice_date"),
        date_add("invoice_date", SALES_WINDOW_DAYS),
        period,
    )
    sum_cols = ("open_amount", "overdue_weight", "invoiced_90_days")
    totals = (
        union_by_name([open_amounts, invoiced_amounts])
        .groupBy("side", "month_end")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    filled_totals = zero_fill(
        totals, side=lit(list(SIDES)), month_end=period.month_ends()
    )
    report = filled_totals.withColumns(
        {
            "days_outstanding": ratio(
                col("open_amount") * SALES_WINDOW_DAYS, "invoiced_90_days"
            ),
            "mean_days_overdue": ratio("overdue_weight", "open_amount"),
        }
    )
    return conform_to_schema(
        report,
        f"side string, month_end date, open_amount {MONEY_TOTAL}, "
        f"invoiced_90_days {MONEY_TOTAL}, days_outstanding double, mean_days_overdue double",
    )


def _monthly_balance_deltas(ledger: Ledger) -> DataFrame:
    """Return the reported and restated balance deltas per invoice and month.

    A view's ``_partner`` column is non-null only in the month the invoice itself takes effect.
    """
    invoices = ledger.live.invoices.selectExpr(
        *INVOICE,
        "partner_id",
        "invoice_date AS day",
        "total_amount AS change",
        "created_at",
    )
    payments = ledger.live.payments.selectExpr(
        *INVOICE, "payment_date AS day", "-amount_paid AS change", "created_at"
    )
    effective_months = {
        "reported": month_start(greatest("day", col("created_at").cast("date"))),
        "restated": month_start("day"),
    }
    agg_exprs = []
    for view in _VIEWS:
        is_effective_month = col(view) == col("month")
        agg_exprs.append(sum_if(is_effective_month, "change").alias(f"{view}_change"))
        agg_exprs.append(
            F.max(when(is_effective_month, col("partner_id"))).alias(f"{view}_partner")
        )
    return (
        union_by_name([invoices, payments])
        .withColumns(effective_months)
        .withColumn("month", explode(array_distinct(array(*_VIEWS))))
        .groupBy(*INVOICE, "month")
        .agg(*agg_exprs)
    )


def restatements(ledger: Ledger, period: Period) -> DataFrame:
    """Return the partner month-end balances that were changed by late-arriving rows.

    In the restated view a row takes effect in the month it is dated. In the reported view it takes
    effect no earlier than the month it was created. Both views are computed in one pass over each
    invoice.
    """
    invoice_window = Window.partitionBy(*INVOICE).orderBy("month")

    def open_amount(view: str) -> Column:
        is_issued = F.max(f"{view}_partner").over(invoice_window).isNotNull()
        remaining = when(is_issued, F.sum(f"{view}_change").over(invoice_window))
        return greatest(remaining, lit(0)).cast(MONEY)

    intervals = _monthly_balance_deltas(ledger).select(
        "side",
        F.max("restated_partner").over(invoice_window).alias("partner_id"),
        "month",
        lead("month").over(invoice_window).alias("next_month"),
        *(open_amount(view).alias(view) for view in _VIEWS),
    )
    open_intervals = intervals.where("reported > 0 OR restated > 0")
    changed_balances = (
        _explode_month_ends(open_intervals, col("month"), col("next_month"), period)
        .groupBy(*ACCOUNT_KEY, "month_end")
        .agg(*(F.sum(view).alias(f"{view}_amount") for view in _VIEWS))
        .withColumn("difference", expr("restated_amount - reported_amount"))
        .where("difference != 0")
    )
    return conform_to_schema(
        filter_active_partners(changed_balances, ledger),
        f"side string, partner_id bigint, month_end date, reported_amount {MONEY_TOTAL}, "
        f"restated_amount {MONEY_TOTAL}, difference {MONEY_TOTAL}",
    )


def rollforward(ledger: Ledger, as_of: date) -> DataFrame:
    """Return monthly opening balance, movements and closing balance per partner up to ``as_of``."""
    signed_amount = col("signed_amount")
    method = col("payment_method")
    movements = {
        "invoiced": sum_if(method.isNull(), signed_amount),
        "paid": sum_if(method != NETTING, -signed_amount),
        "netted": sum_if(method == NETTING, -signed_amount),
    }
    monthly_activity = (
        account_entries(ledger)
        .where(col("entry_date") <= as_of)
        .groupBy(*ACCOUNT_KEY, month_start("entry_date").alias("month_start"))
        .agg(*(total.alias(name) for name, total in movements.items()))
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_start")
    net_change = expr("invoiced - paid - netted")
    next_active_month = coalesce(
        lead("month_start").over(account_window), add_months(lit(as_of), 1)
    )
    inactive_months = col("quiet_for")
    monthly_balances = (
        filter_active_partners(monthly_activity, ledger)
        .withColumns(
            {
                "closing_balance": F.sum(net_change).over(account_window),
                "quiet_for": calendar_months_between(next_active_month, "month_start")
                - 1,
            }
        )
        .withColumn("quiet_for", explode(sequence(lit(0), inactive_months)))
        .withColumn("month_start", add_months("month_start", inactive_months))
        .withColumns(
            {name: expr(f"IF(quiet_for = 0, {name}, 0)") for name in movements}
        )
        .withColumn("opening_balance", col("closing_balance") - net_change)
    )
    return conform_to_schema(
        monthly_balances,
        f"side string, partner_id bigint, month_start date, opening_balance {MONEY_TOTAL}, "
        f"invoiced {MONEY_TOTAL}, paid {MONEY_TOTAL}, netted {MONEY_TOTAL}, "
        f"closing_balance {MONEY_TOTAL}",
    )
