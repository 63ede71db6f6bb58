"""Current receivable and payable balances. Payments are included regardless of their date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, min_by, struct, when

from duebook.functions.aging import OPEN_BUCKETS, aging_bucket
from duebook.functions.money import ratio, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    account_entries,
    invoice_balances,
    filter_active_partners,
    open_balances,
    open_items,
    with_partner,
)
from duebook.plans.frames import conform_to_schema, zero_fill
from duebook.plans.matching import match_in_order
from duebook.plans.scratch import materialize
from duebook.plans.windows import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from duebook.schema import ACCOUNT_KEY, AR, MONEY, MONEY_TOTAL, SIDES

_BUCKET_COLUMNS = (
    "current_amount",
    "days_1_30",
    "days_31_60",
    "days_61_90",
    "days_over_90",
)


def partner_balances(ledger: Ledger) -> DataFrame:
    """Return the open balance of each customer and supplier, or 0 if nothing is outstanding."""
    return conform_to_schema(
        open_balances(ledger),
        "side string, partner_id bigint, partner_code string, open_invoices bigint, "
        f"open_amount {MONEY_TOTAL}, oldest_due_date date",
    )


def _aged_open_items(ledger: Ledger, day: date) -> DataFrame:
    return open_items(ledger).withColumn("aging_bucket", aging_bucket(day))


def aged_trial_balance(ledger: Ledger, day: date) -> DataFrame:
    """Return one row per partner with open invoices, pivoting the open amount by aging bucket."""
    bucket_sums = (
        sum_if(col("aging_bucket") == bucket, "remaining_amount").alias(name)
        for bucket, name in zip(OPEN_BUCKETS, _BUCKET_COLUMNS)
    )
    by_partner = (
        _aged_open_items(ledger, day)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("open_invoices"),
            *bucket_sums,
            F.sum("remaining_amount").alias("open_amount"),
        )
    )
    return (
        with_partner(by_partner, ledger, "company_name")
        .withColumnRenamed("company_name", "partner_name")
        .select(
            "side",
            "partner_id",
            "partner_name",
            "open_invoices",
            *_BUCKET_COLUMNS,
            "open_amount",
        )
    )


def aging_summary(ledger: Ledger, day: date) -> DataFrame:
    """Aggregate open invoices, partners and amount per side for each aging bucket and ``ALL``."""
    agg_exprs = [F.sum(name).alias(name) for name in ("open_invoices", "open_amount")]
    by_partner = (
        _aged_open_items(ledger, day)
        .selectExpr(
            *ACCOUNT_KEY,
            "explode(array(aging_bucket, 'ALL')) AS aging_bucket",
            "1 AS open_invoices",
            "remaining_amount AS open_amount",
        )
        .groupBy(*ACCOUNT_KEY, "aging_bucket")
        .agg(*agg_exprs)
    )
    totals = (
        filter_active_partners(by_partner, ledger)
        .groupBy("side", "aging_bucket")
        .agg(*agg_exprs, count("*").alias("partner_count"))
    )
    side_total = F.sum(when(col("aging_bucket") == "ALL", col("open_amount")))
    summary = zero_fill(
        totals, side=lit(list(SIDES)), aging_bucket=lit([*OPEN_BUCKETS, "ALL"])
    ).withColumn(
        "amount_share",
        ratio("open_amount", side_total.over(Window.partitionBy("side"))),
    )
    return conform_to_schema(
        summary,
        "side string, aging_bucket string, open_invoices bigint, partner_count bigint, "
        f"open_amount {MONEY_TOTAL}, amount_share double",
    )


def top_overdue_customers(ledger: Ledger, day: date, top: int = 20) -> DataFrame:
    """Return the ``top`` customers by amount in each overdue bucket, with their largest invoice."""
    receivables = ledger.only(AR)
    largest_first = struct(-col("remaining_amount"), "invoice_id")
    overdue = (
        _aged_open_items(receivables, day)
        .where(col("due_date") < day)
        .groupBy(*ACCOUNT_KEY, "aging_bucket")
        .agg(
            F.sum("remaining_amount").alias("overdue_amount"),
            count("*").alias("invoice_count"),
            min_by("invoice_id", largest_first).alias("largest_invoice_id"),
        )
    )
    # Spark pushes the rank limit below the shuffle, so each window partition stays small.
    rank_window = Window.partitionBy("aging_bucket").orderBy(
        desc("overdue_amount"), "partner_id"
    )
    ranked = (
        with_partner(overdue, receivables, "company_name")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(col("rank_no") <= top)
        .withColumnsRenamed(
            {"partner_id": "customer_id", "company_name": "customer_name"}
        )
    )
    return conform_to_schema(
        ranked,
        "aging_bucket string, rank_no bigint, customer_id bigint, customer_name string, "
        f"overdue_amount {MONEY_TOTAL}, invoice_count bigint, largest_invoice_id bigint",
    )


def balance_concentration(ledger: Ledger) -> DataFrame:
    """Rank each side's partners by open amount, with their individual and cumulative shares."""
    amount = col("open_amount")
    outstanding_balances = (
        open_balances(ledger)
        .where("open_invoices > 0")
        .select(*ACCOUNT_KEY, amount, (-amount).alias("largest_first"))
    )
    ranked = with_window_measures(
        materialize(outstanding_balances),
        ["side"],
        ["largest_first", "partner_id"],
        rank_no=row_number(),
        cumulative_amount=running_sum(amount),
        side_total=group_sum(amount),
    )
    shares = {
        "amount_share": ratio(amount, "side_total"),
        "cumulative_share": ratio("cumulative_amount", "side_total"),
    }
    return conform_to_schema(
        ranked.withColumns(shares),
        f"side string, partner_id bigint, rank_no bigint, open_amount {MONEY_TOTAL}, "
        f"cumulative_amount {MONEY_TOTAL}, amount_share double, cumulative_share double",
    )


def partner_statements(ledger: Ledger) -> DataFrame:
    """List each partner's invoices and payments by date, invoices first, with a running balance."""
    entries = account_entries(ledger).drop("created_at", "payment_method")
    statement_lines = with_window_measures(
        materialize(filter_active_partners(entries, ledger)),
        ACCOUNT_KEY,
        ["entry_date", "entry_type", "entry_id"],
        line_no=row_number(),
        balance=running_sum(col("signed_amount")),
    )
    return conform_to_schema(
        statement_lines,
        "side string, partner_id bigint, line_no bigint, entry_type string, entry_id bigint, "
        f"document_number string, entry_date date, signed_amount {MONEY}, balance {MONEY_TOTAL}",
    )


def overpayment_moves(ledger: Ledger) -> DataFrame:
    """Propose a FIFO reallocation of each partner's overpayments to its open invoices."""
    unsettled = (
        invoice_balances(ledger)
        .where("remaining_amount != 0")
        .selectExpr(
            *ACCOUNT_KEY,
            "remaining_amount < 0 AS is_source",
            "invoice_id AS item_id",
            "invoice_date",
            "abs(remaining_amount) AS amount",
        )
    )
    allocations = match_in_order(
        materialize(filter_active_partners(unsettled, ledger)),
        ACCOUNT_KEY,
        ["invoice_date", "item_id"],
    )
    return allocations.selectExpr(
        "side",
        "partner_id",
        "source_id AS from_invoice_id",
        "target_id AS to_invoice_id",
        f"CAST(amount AS {MONEY}) AS moved_amount",
    )
