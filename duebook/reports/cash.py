"""Reports on actual and expected cash flows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    sequence,
    when,
    year,
)

from duebook.functions.dates import (
    Period,
    month_label,
    month_start,
    calendar_months_between,
)
from duebook.functions.money import zero_if_null, ratio, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    filter_active_partners,
    open_items,
    partner_payments,
    cumulative_payments,
)
from duebook.plans.frames import conform_to_schema, zero_fill
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, running_sum
from duebook.schema import ACCOUNT_KEY, AP, AR, INVOICE, MONEY, MONEY_TOTAL, NETTING

LATE_ENTRY_DAYS = 7


def due_schedule(ledger: Ledger, day: date, weeks: int = 13) -> DataFrame:
    """Aggregate receipts and disbursements by due week, with the cumulative net.

    Period 0 covers everything due before ``day``; the last period covers everything due beyond the
    ``weeks`` horizon.
    """
    week = floor(datediff("due_date", lit(day)) / 7).cast("int") + 1
    due_by_period = (
        filter_active_partners(open_items(ledger), ledger)
        .groupBy(least(greatest(week, lit(0)), lit(weeks + 1)).alias("period_no"))
        .agg(
            sum_if(col("side") == AR, "remaining_amount").alias("receipts_due"),
            sum_if(col("side") == AP, "remaining_amount").alias("payments_due"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per period.
    period_no = col("period_no")
    net = expr("receipts_due - payments_due")
    schedule = zero_fill(
        due_by_period, period_no=sequence(lit(0), lit(weeks + 1))
    ).withColumns(
        {
            "period_start": when(
                period_no > 0, date_add(lit(day), (period_no - 1) * 7)
            ),
            "net_due": net,
            "cumulative_net": F.sum(net).over(Window.orderBy(period_no)),
        }
    )
    return conform_to_schema(
        schedule,
        f"period_no bigint, period_start date, receipts_due {MONEY_TOTAL}, "
        f"payments_due {MONEY_TOTAL}, net_due {MONEY_TOTAL}, cumulative_net {MONEY_TOTAL}",
    )


def cash_received(ledger: Ledger, period: Period) -> Decimal:
    """Return total cash received from customers in ``period``, excluding netting payments."""
    daily_totals = daily_cash(ledger.only(AR).payments)
    in_period = daily_totals.where(
        col("payment_date").between(period.first, period.last)
    )
    return in_period.agg(zero_if_null(F.sum("cash_in"))).first()[0]


def payment_run(ledger: Ledger, due_by: date, budget: Decimal) -> DataFrame:
    """Allocate ``budget`` to open payables due on or before ``due_by``, earliest due date first.

    Each invoice is marked ``PAY``, ``DEFER`` or, for at most one invoice, ``PART_PAY``.
    """
    payables = ledger.only(AP)
    remaining = col("remaining_amount")
    due_invoices = filter_active_partners(
        open_items(payables).where(col("due_date") <= due_by), payables
    )
    base_schema = (
        "invoice_id bigint, invoice_number string, supplier_id bigint, due_date date, "
        f"remaining_amount {MONEY}"
    )
    payment_queue = with_window_measures(
        materialize(
            conform_to_schema(
                due_invoices.withColumnRenamed("partner_id", "supplier_id"), base_schema
            )
        ),
        [],
        ["due_date", "invoice_id"],
        needed=running_sum(remaining),
    )
    proposed = least(remaining, greatest(budget - (col("needed") - remaining), lit(0)))
    decision = (
        when(proposed == remaining, "PAY")
        .when(proposed > 0, "PART_PAY")
        .otherwise("DEFER")
    )
    return conform_to_schema(
        payment_queue.withColumns({"proposed_amount": proposed, "decision": decision}),
        f"{base_schema}, proposed_amount {MONEY}, decision string",
    )


def payments_by_method(ledger: Ledger) -> DataFrame:
    """Aggregate payments by side, month and method. Subtotals show ``ALL`` in rolled-up columns."""
    by_partner = (
        partner_payments(ledger)
        .groupBy(
            *ACCOUNT_KEY, month_start("payment_date").alias("month"), "payment_method"
        )
        .agg(count("*").alias("payments"), F.sum("amount_paid").alias("amount"))
    )
    levels = [["month", "payment_method"], ["month"], ["payment_method"], []]
    totals = (
        filter_active_partners(by_partner, ledger)
        .groupingSets(
            [["side", *level] for level in levels], "side", "month", "payment_method"
        )
        .agg(
            lit(["DETAIL", "MONTH", "METHOD", "SIDE"])[grouping_id()].alias(
                "total_level"
            ),
            F.sum("payments").alias("payment_count"),
            count_distinct("partner_id").alias("partner_count"),
            F.sum("amount").alias("amount_total"),
        )
        .withColumn("payment_month", month_label("month"))
        .fillna("ALL", ["payment_month", "payment_method"])
    )
    return conform_to_schema(
        totals,
        "side string, total_level string, payment_month string, payment_method string, "
        f"payment_count bigint, partner_count bigint, amount_total {MONEY_TOTAL}",
    )


def daily_cash(payments: DataFrame) -> DataFrame:
    """Aggregate cash and netting by payment date (batch or streaming). Does not read invoices."""
    is_netting = col("payment_method") == NETTING
    is_incoming = col("side") == AR
    entry_lag = datediff(col("created_at").cast("date"), "payment_date")
    daily_totals = (
        payments.where("NOT is_deleted")
        .groupBy("payment_date")
        .agg(
            sum_if(is_incoming & ~is_netting, "amount_paid").alias("cash_in"),
            sum_if(~is_incoming & ~is_netting, "amount_paid").alias("cash_out"),
            sum_if(is_incoming & is_netting, "amount_paid").alias("netted_in"),
            sum_if(~is_incoming & is_netting, "amount_paid").alias("netted_out"),
            count("*").alias("payment_count"),
            count_if(entry_lag > LATE_ENTRY_DAYS).alias("late_entries"),
        )
        .withColumn("net_cash", expr("cash_in - cash_out"))
    )
    return conform_to_schema(
        daily_totals,
        f"payment_date date, cash_in {MONEY_TOTAL}, cash_out {MONEY_TOTAL}, "
        f"net_cash {MONEY_TOTAL}, netted_in {MONEY_TOTAL}, netted_out {MONEY_TOTAL}, "
        "payment_count bigint, late_entries bigint",
    )


def collection_cohorts(ledger: Ledger, day: date) -> DataFrame:
    """Compute cumulative collections per monthly invoice cohort for each month up to ``day``.

    Collections are capped at each invoice's total, so overpayments never offset other invoices.
    An invoice with a negative total is a credit and counts as collected from month 0.
    """
    receivables = ledger.only(AR).as_of(day)
    daily_collected = expr(
        "least(total_amount, paid_so_far) - least(total_amount, paid_so_far - paid_that_day)"
    )
    is_first_invoice_row = isnull("previous_date")
    months_since = greatest(
        calendar_months_between("payment_date", "invoice_date"), lit(0)
    )
    monthly_totals = (
        filter_active_partners(receivables.live.invoices, receivables)
        .join(cumulative_payments(receivables), INVOICE, "left")
        .groupBy(
            month_start("invoice_date").alias("cohort_month"),
            months_since.alias("from_month"),
        )
        .agg(
            sum_if(is_first_invoice_row, "total_amount").alias("invoiced"),
            sum_if(is_first_invoice_row, expr("least(total_amount, 0)")).alias(
                "credited"
            ),
            F.sum(daily_collected).alias("collected"),
        )
    )
    month_offsets = sequence(lit(0), calendar_months_between(lit(day), "cohort_month"))
    cohorts = (
        monthly_totals.withColumn("months_since", explode(month_offsets))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.sum("invoiced").alias("invoiced"),
            expr(
                "sum(credited + IF(from_month <= months_since, collected, 0)) AS collected"
            ),
        )
        .withColumn("collected_share", ratio("collected", "invoiced"))
    )
    return conform_to_schema(
        cohorts,
        f"cohort_month date, months_since bigint, invoiced {MONEY_TOTAL}, "
        f"collected {MONEY_TOTAL}, collected_share double",
    )


def tax_summary(ledger: Ledger) -> DataFrame:
    """Return monthly sales and purchase tax with the year-to-date net. Does not read partners."""
    is_sale = col("side") == AR
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    return (
        ledger.live.invoices.groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            sum_if(is_sale, "amount").alias("sales_amount"),
            sum_if(is_sale & (col("tax_amount") == 0), "amount").alias("untaxed_sales"),
            sum_if(is_sale, "tax_amount").alias("output_tax"),
            sum_if(~is_sale, "amount").alias("purchase_amount"),
            sum_if(~is_sale, "tax_amount").alias("input_tax"),
        )
        .withColumn("net_tax", expr("output_tax - input_tax").cast(MONEY_TOTAL))
        .withColumn(
            "net_tax_year_to_date", F.sum("net_tax").over(ytd_window).cast(MONEY_TOTAL)
        )
    )
