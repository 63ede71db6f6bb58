"""Audit reports: integrity violations, and valid rows flagged for review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    isnotnull,
    lit,
    struct,
    substring_index,
    unix_date,
    when,
)

from duebook.functions.money import zero_if_null, ratio, sum_if
from duebook.functions.text import link_key, match_key, null_if_empty
from duebook.ledger import Ledger
from duebook.operators.balances import (
    daily_payments,
    filter_active_partners,
    open_items,
    paid_by_invoice,
)
from duebook.operators.quality import PARENT, ROW_RULES, UNIQUE, find_ledger_violations
from duebook.plans.frames import conform_to_schema, zero_fill
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.plans.windows import (
    group_sum,
    with_window_measures,
    row_number,
    lag,
    running_sum,
)
from duebook.schema import (
    ACCOUNT_KEY,
    AR,
    INVOICE,
    MONEY,
    MONEY_TOTAL,
    NETTING,
    SIDES,
    TABLES,
)

_SERIES_AND_SERIAL_PATTERN = r"\A[A-Z0-9]+-[0-9]{1,18}\z"

# Maps each invoice finding to its (condition, amount) SQL expressions.
_EXCEPTION_RULES = {
    "PAID_BUT_DELETED": ("is_deleted AND has_payments", "paid"),
    "TOTAL_MISMATCH": ("NOT is_deleted AND mismatch != 0", "mismatch"),
    "OVERPAID": ("NOT is_deleted AND paid > total_amount", "paid - total_amount"),
    "PAID_BEFORE_ISSUE": ("NOT is_deleted AND prepaid IS NOT NULL", "prepaid"),
    "HIDDEN_BALANCE": ("NOT is_deleted AND total_amount > paid", "total_amount - paid"),
}


def integrity_summary(ledger: Ledger) -> DataFrame:
    """Return the count and lowest id of violating rows for each table and rule type."""
    violation_counts = (
        find_ledger_violations(ledger)
        .groupBy("table_name", "rule_name")
        .agg(
            count_distinct("row_id").alias("broken_rows"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return zero_fill(
        violation_counts,
        table_name=lit([table.name for table in TABLES]),
        rule_name=lit([*ROW_RULES, UNIQUE, PARENT]),
    ).withColumn("first_row_id", when(col("broken_rows") > 0, col("first_row_id")))


def ledger_exceptions(ledger: Ledger) -> DataFrame:
    """Find inconsistent invoices and amounts that soft deletes exclude from the aging report.

    Deleted invoices and partners are included; only deleted payments are excluded.
    """
    group_cols = [*INVOICE, "partner_id", "is_deleted", "total_amount", "mismatch"]
    paid = col("paid_that_day")
    is_prepaid = col("payment_date") < col("invoice_date")
    findings_sql = ", ".join(
        f"IF({condition}, named_struct('finding', '{name}', 'finding_amount', {amount}), NULL)"
        for name, (condition, amount) in _EXCEPTION_RULES.items()
    )
    active_partners = ledger.live.partners.selectExpr(*ACCOUNT_KEY, "true AS is_shown")
    return conform_to_schema(
        ledger.invoices.withColumn(
            "mismatch", expr("total_amount - amount - tax_amount")
        )
        .join(daily_payments(ledger), INVOICE, "left")
        .groupBy(*group_cols)
        .agg(
            (count(paid) > 0).alias("has_payments"),
            zero_if_null(F.sum(paid)).alias("paid"),
            F.sum(when(is_prepaid, paid)).alias("prepaid"),
        )
        .selectExpr(*INVOICE, "partner_id", f"inline(array({findings_sql}))")
        .where("finding IS NOT NULL")
        .join(active_partners, ACCOUNT_KEY, "left")
        .where("finding != 'HIDDEN_BALANCE' OR is_shown IS NULL"),
        "side string, invoice_id bigint, partner_id bigint, finding string, "
        f"finding_amount {MONEY}",
    )


def netting_reconciliation(ledger: Ledger) -> DataFrame:
    """Reconcile the AR and AP amounts posted by each netting offset. Does not read invoices."""
    agg_exprs = []
    for side in SIDES:
        is_included = (col("side") == side) & ~col("is_deleted")
        agg_exprs.append(count_if(is_included).alias(f"{side.lower()}_count"))
        agg_exprs.append(
            sum_if(is_included, "amount_paid").alias(f"{side.lower()}_amount")
        )
    return (
        ledger.payments.where(col("payment_method") == NETTING)
        .fillna("", "reference_number")
        .groupBy("reference_number")
        .agg(*agg_exprs, count_if("is_deleted").alias("voided_count"))
        .selectExpr(
            "*",
            f"CAST(ar_amount - ap_amount AS {MONEY_TOTAL}) AS difference",
            """CASE WHEN ar_count = 0 AND ap_count = 0 THEN 'VOIDED'
                    WHEN ar_count = 0 OR ap_count = 0 THEN 'ONE_SIDED'
                    WHEN ar_amount != ap_amount THEN 'UNBALANCED'
                    ELSE 'BALANCED' END AS verdict""",
        )
    )


def duplicate_payments(ledger: Ledger, within_days: int = 3) -> DataFrame:
    """Find payments dated at most ``within_days`` after one with the same invoice and amount.

    Excludes netting payments and does not read invoices.
    """
    payments = ledger.live.payments.where(col("payment_method") != NETTING).select(
        *INVOICE, "amount_paid", "payment_date", "payment_id", "reference_number"
    )
    same_reference = link_key("reference_number") == link_key("before.reference_number")
    suspected_duplicates = (
        with_window_measures(
            payments,
            [*INVOICE, "amount_paid"],
            ["payment_date", "payment_id"],
            before=lag(struct("payment_id", "payment_date", "reference_number")),
        )
        .withColumns(
            {
                "previous_payment_id": col("before.payment_id"),
                "days_apart": datediff("payment_date", "before.payment_date"),
                "same_reference": coalesce(same_reference, lit(False)),
            }
        )
        .where(col("days_apart") <= within_days)
    )
    return conform_to_schema(
        suspected_duplicates,
        "side string, payment_id bigint, previous_payment_id bigint, invoice_id bigint, "
        f"amount_paid {MONEY}, days_apart bigint, same_reference boolean",
    )


def duplicate_bills(ledger: Ledger, within_days: int = 7) -> DataFrame:
    """Find invoices dated at most ``within_days`` after one with the same partner and total.

    Each is reported with its earliest match in that window. Candidates are counted per day to avoid
    a quadratic self-join: 1,000 matching invoices produce 1,000 rows rather than about 500,000.
    """
    duplicate_key = [*ACCOUNT_KEY, "total_amount"]
    daily_key = [*duplicate_key, "invoice_date"]
    date_window = Window.partitionBy(*duplicate_key).orderBy(unix_date("invoice_date"))
    lookback_window = date_window.rangeBetween(-within_days, 0)
    candidate_days = (
        ledger.live.invoices.groupBy(*daily_key)
        .agg(count("*").alias("bills"), F.min("invoice_id").alias("first_id"))
        .select(
            *daily_key,
            (F.sum("bills").over(lookback_window) - col("bills")).alias(
                "on_earlier_days"
            ),
            first("first_id").over(lookback_window).alias("original_invoice_id"),
            F.sum("bills")
            .over(date_window.rangeBetween(-within_days, within_days))
            .alias("nearby"),
        )
        .where("nearby > 1")
    )
    candidates = materialize(
        filter_active_partners(
            lookup_join(ledger.live.invoices, candidate_days, daily_key, "inner"),
            ledger,
        )
        .join(paid_by_invoice(ledger), INVOICE, "left")
        .select(
            *daily_key,
            "invoice_id",
            "on_earlier_days",
            "original_invoice_id",
            null_if_empty(col("description")).alias("description"),
            isnotnull("payment_count").alias("has_payment"),
        )
    )
    originals = candidates.select(
        "side",
        col("invoice_id").alias("original_invoice_id"),
        struct("invoice_date", "description", "has_payment").alias("original"),
    )
    suspected_duplicates = (
        with_window_measures(candidates, daily_key, ["invoice_id"], turn=row_number())
        .where("invoice_id != original_invoice_id")
        .join(originals, ["original_invoice_id", "side"])
        .selectExpr(
            "*",
            "on_earlier_days + turn - 1 AS candidate_count",
            "datediff(invoice_date, original.invoice_date) AS days_apart",
            "(description = original.description) IS TRUE AS same_description",
            "has_payment AND original.has_payment AS both_paid",
        )
    )
    return conform_to_schema(
        suspected_duplicates,
        f"side string, invoice_id bigint, partner_id bigint, total_amount {MONEY}, "
        "original_invoice_id bigint, candidate_count bigint, days_apart bigint, "
        "same_description boolean, both_paid boolean",
    )


def number_gaps(ledger: Ledger) -> DataFrame:
    """Find missing serial ranges in each sales invoice series. Deleted invoices count as used."""
    invoice_number = match_key("invoice_number")
    used_serials = (
        ledger.only(AR)
        .invoices.where(invoice_number.rlike(_SERIES_AND_SERIAL_PATTERN))
        .select(
            substring_index(invoice_number, "-", 1).alias("series"),
            substring_index(invoice_number, "-", -1).try_cast("long").alias("serial"),
        )
        .distinct()
    )
    return (
        with_window_measures(
            materialize(used_serials), ["series"], ["serial"], before=lag(col("serial"))
        )
        .where("serial - before > 1")
        .selectExpr(
            "series",
            "before + 1 AS first_missing",
            "serial - 1 AS last_missing",
            "serial - before - 1 AS missing_count",
        )
    )


def unusual_amounts(
    ledger: Ledger, factor: int = 10, min_invoices: int = 5
) -> DataFrame:
    """Find invoices whose total is at least ``factor`` times their partner's exact lower median."""
    invoices = ledger.live.invoices.select(*ACCOUNT_KEY, "total_amount", "invoice_id")
    medians = (
        with_window_measures(
            invoices,
            ACCOUNT_KEY,
            ["total_amount", "invoice_id"],
            rank=row_number(),
            invoice_count=group_sum(lit(1)),
        )
        .where("rank = (invoice_count + 1) DIV 2 AND total_amount > 0")
        .where(col("invoice_count") >= min_invoices)
        .selectExpr(*ACCOUNT_KEY, "invoice_count", "total_amount AS median_amount")
    )
    outliers = (
        lookup_join(
            invoices, filter_active_partners(medians, ledger), ACCOUNT_KEY, "inner"
        )
        .where(col("total_amount") >= col("median_amount") * factor)
        .withColumn("times_median", ratio("total_amount", "median_amount"))
    )
    return conform_to_schema(
        outliers,
        f"side string, invoice_id bigint, partner_id bigint, total_amount {MONEY}, "
        f"invoice_count bigint, median_amount {MONEY}, times_median double",
    )


def monetary_unit_sample(
    ledger: Ledger, start: Decimal | int, interval: Decimal | int
) -> DataFrame:
    """Select a deterministic sample of open invoices, weighted by remaining amount.

    Remaining amounts are accumulated per side in invoice id order. An invoice is selected if its
    cumulative range contains a sampling point ``start + k * interval`` for some integer ``k >= 0``.
    """
    if interval <= 0:
        raise ValueError(f"interval must be positive, not {interval}")

    def count_points_up_to(amount: Column) -> Column:
        full_intervals = call_function("div", amount - start, lit(interval))
        return when(amount >= start, full_intervals + 1).otherwise(0)

    remaining = col("remaining_amount")
    cumulative = col("cumulative_amount")
    items = filter_active_partners(
        open_items(ledger).select(*INVOICE, "partner_id", remaining), ledger
    )
    running_totals = with_window_measures(
        materialize(items),
        ["side"],
        ["invoice_id"],
        cumulative_amount=running_sum(remaining),
    )
    hit_count = count_points_up_to(cumulative) - count_points_up_to(
        cumulative - remaining
    )
    return conform_to_schema(
        running_totals.withColumn("hit_count", hit_count).where("hit_count > 0"),
        f"side string, invoice_id bigint, partner_id bigint, remaining_amount {MONEY}, "
        f"cumulative_amount {MONEY_TOTAL}, hit_count bigint",
    )
