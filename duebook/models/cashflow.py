"""Forecast weekly payments on the invoices that are open at a cutoff date."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from duebook.functions.aging import days_past_due
from duebook.functions.dates import ascending_sequence
from duebook.functions.money import zero_if_null, ratio, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    daily_payments,
    open_balance_intervals,
    without_deleted_partners,
)
from duebook.plans.frames import conform_to_schema, union_by_name, zero_fill
from duebook.plans.scratch import materialize
from duebook.schema import INVOICE, MONEY_TOTAL, SIDES

_SNAPSHOT_INTERVAL_DAYS = 28
# Invoices are bucketed by weeks past due, clamped to this range because they behave alike beyond it.
_YOUNGEST_CLASS, _OLDEST_CLASS = -10, 20
# Pseudo-count of invoices used to smooth each age class towards the mean of its ledger side.
_PRIOR_INVOICES = 5


def open_items_forecast(ledger: Ledger, cutoff: date, weeks: int = 8) -> DataFrame:
    """Return forecast and actual payments per ledger side and week after ``cutoff``.

    The model takes snapshots of open invoices at four-week intervals over the full history and
    estimates, per age class, the share paid in each subsequent week. Training uses only snapshots
    whose forecast horizon ends on or before the cutoff.
    """
    first_training_snapshot = math.ceil(weeks * 7 / _SNAPSHOT_INTERVAL_DAYS)

    def to_snapshot_index(date_col: str) -> Column:
        return floor(datediff(lit(cutoff), date_col) / _SNAPSHOT_INTERVAL_DAYS).cast(
            "int"
        )

    latest_snapshot = greatest(to_snapshot_index("until_day") + 1, lit(0))
    snapshot_indices = ascending_sequence(
        latest_snapshot, to_snapshot_index("from_day")
    )
    snapshot_date = date_sub(lit(cutoff), col("look") * _SNAPSHOT_INTERVAL_DAYS)
    weeks_past_due = floor(days_past_due(snapshot_date) / 7)
    age_class = least(
        greatest(weeks_past_due, lit(_YOUNGEST_CLASS)), lit(_OLDEST_CLASS)
    )
    snapshots = materialize(
        open_balance_intervals(without_deleted_partners(ledger))
        .withColumn("look", explode(snapshot_indices))
        .where(f"look = 0 OR look >= {first_training_snapshot}")
        .select(
            *INVOICE,
            "remaining_amount",
            snapshot_date.alias("look_day"),
            (col("look") > 0).alias("is_past"),
            age_class.alias("age_class"),
        )
    )

    group_keys = ["side", "age_class"]
    is_past = col("is_past")
    week_numbers = sequence(lit(1), lit(weeks))
    exposure = (
        snapshots.groupBy(*group_keys)
        .agg(
            count_if(is_past).alias("past_invoices"),
            sum_if(~is_past, "remaining_amount").alias("open_amount"),
        )
        .withColumn("week_no", explode(week_numbers))
    )
    paid_share = least(
        greatest(ratio("paid_that_day", "remaining_amount"), lit(0)), lit(1)
    )
    weekly_payments = (
        snapshots.join(daily_payments(ledger), INVOICE)
        .withColumn("week_no", ceil(datediff("payment_date", "look_day") / 7))
        .where(col("week_no").between(1, weeks))
        .groupBy(*group_keys, "week_no")
        .agg(
            sum_if(is_past, paid_share).alias("past_shares"),
            sum_if(~is_past, "paid_that_day").alias("actual_amount"),
        )
    )
    sum_columns = ("past_invoices", "open_amount", "past_shares", "actual_amount")
    side_week_window = Window.partitionBy("side", "week_no")
    side_share = ratio(
        *(
            F.sum(name).over(side_week_window)
            for name in ("past_shares", "past_invoices")
        )
    )
    expected_share = (
        col("past_shares") + zero_if_null(side_share) * _PRIOR_INVOICES
    ) / (col("past_invoices") + _PRIOR_INVOICES)
    forecast = (
        union_by_name([exposure, weekly_payments])
        .groupBy(*group_keys, "week_no")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in sum_columns))
        .withColumn("forecast_amount", col("open_amount") * expected_share)
        .groupBy("side", "week_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("actual_amount", "forecast_amount"))
        )
    )
    return conform_to_schema(
        zero_fill(forecast, side=lit(list(SIDES)), week_no=week_numbers),
        f"side string, week_no bigint, actual_amount {MONEY_TOTAL}, forecast_amount double",
    )
