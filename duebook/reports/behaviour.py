"""Reports on invoice settlement times and active partner counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    sequence,
    when,
)

from duebook.functions.dates import Period, month_label
from duebook.ledger import Ledger
from duebook.operators.balances import (
    first_fully_paid_date,
    filter_active_partners,
    aggregate_per_invoice,
)
from duebook.plans.frames import conform_to_schema, zero_fill
from duebook.schema import ACCOUNT_KEY, SIDES

PERCENTILES = (50, 90, 99)
# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14


def _get_settled_invoices(ledger: Ledger, day: date) -> DataFrame:
    return (
        aggregate_per_invoice(ledger.paid_by(day), settled_on=first_fully_paid_date())
        .where("settled_on IS NOT NULL")
        .withColumns(
            {
                "days_to_settle": datediff("settled_on", "invoice_date").cast("long"),
                "days_late": greatest(datediff("settled_on", "due_date"), lit(0)),
            }
        )
    )


def payment_behaviour(ledger: Ledger, day: date) -> DataFrame:
    """Aggregate days to settle and days late per partner for invoices settled by ``day``."""
    # The median stores one count per distinct value, so its state does not grow with row count.
    partner_stats = (
        _get_settled_invoices(ledger, day)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("settled_invoices"),
            count_if(col("days_late") > 0).alias("late_invoices"),
            avg("days_to_settle").alias("mean_days_to_settle"),
            median("days_late").alias("median_days_late"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    return conform_to_schema(
        filter_active_partners(partner_stats, ledger),
        "side string, partner_id bigint, settled_invoices bigint, late_invoices bigint, "
        "mean_days_to_settle double, median_days_late double, max_days_late bigint",
    )


def days_to_pay_quantiles(ledger: Ledger, day: date) -> DataFrame:
    """Compute p50, p90 and p99 days to settle per side, by invoice month and overall (``ALL``).

    Whole-day values have low cardinality, so a histogram is exact and as compact as a sketch.
    """
    group_cols = ["side", "invoice_month"]
    histogram = (
        filter_active_partners(_get_settled_invoices(ledger, day), ledger)
        .withColumn(
            "invoice_month", explode(array(month_label("invoice_date"), lit("ALL")))
        )
        .groupBy(*group_cols, "days_to_settle")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "settled_invoices": F.sum("count").over(group_window),
            "at_most": F.sum("count").over(group_window.orderBy("days_to_settle")),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("at_most") * 100 >= col("settled_invoices") * percent
        return F.min(when(meets_threshold, col("days_to_settle"))).alias(f"p{percent}")

    return cumulative_counts.groupBy(*group_cols, "settled_invoices").agg(
        *map(percentile, PERCENTILES)
    )


def active_partners(ledger: Ledger, period: Period) -> DataFrame:
    """Estimate, for each day, the distinct partners invoiced in the trailing 30 and 90 days.

    Invoices are scanned once to build daily HyperLogLog sketches, which are merged for each rolling
    window. Does not read the partner tables.
    """
    daily_sketches = (
        ledger.live.invoices.where(
            col("invoice_date").between(period.first - timedelta(days=89), period.last)
        )
        .groupBy("side", "invoice_date")
        .agg(
            count("*").alias("invoices"),
            hll_sketch_agg("partner_id", _SKETCH_BITS).alias("partners"),
        )
    )
    recent_sketch = when(col("age") < 30, col("partners"))
    rolling_counts = (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(89))))
        .groupBy("side", date_add("invoice_date", "age").alias("report_day"))
        .agg(
            F.sum("invoices").alias("invoices_90_days"),
            hll_sketch_estimate(hll_union_agg(recent_sketch)).alias("partners_30_days"),
            hll_sketch_estimate(hll_union_agg("partners")).alias("partners_90_days"),
        )
    )
    return zero_fill(rolling_counts, side=lit(list(SIDES)), report_day=period.days())
