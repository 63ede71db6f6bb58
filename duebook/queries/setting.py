"""Run dates and output locations for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from duebook.functions.dates import Period, timestamp_ntz_lit
from duebook.plans.scratch import new_scratch_folder
from duebook.sources.outbox import Outbox
from duebook.sources.store import TableStore

RUN_TIME = datetime(2026, 7, 27, 18)
RUN_DAY = RUN_TIME.date()
MONTH_START = datetime(2026, 7, 1)
QUARTER_END = date(2026, 3, 31)
ALL_DAYS = Period(date(2024, 7, 1), RUN_DAY)
CLOSED_MONTHS = Period(ALL_DAYS.first, date(2026, 6, 30))


def entered_before_this_month() -> Column:
    return col("created_at") < timestamp_ntz_lit(MONTH_START)


def new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_folder(spark, "store"))


def new_ledger_store(spark: SparkSession, folder: str) -> TableStore:
    """Create a store initialized from the ledger in ``folder``."""
    return TableStore(spark, new_scratch_folder(spark, "store"), origin=folder)


def new_outbox(spark: SparkSession) -> Outbox:
    return Outbox(spark, new_scratch_folder(spark, "outbox"))
