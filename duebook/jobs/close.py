"""Daily close: apply updates, ingest invoices, run netting and aging, and prepare reminders."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from duebook.functions.aging import days_past_due
from duebook.jobs.intake import ingest_submissions
from duebook.jobs.maintenance import APPLIED_UPDATES, apply_updates
from duebook.jobs.netting import net_requests
from duebook.jobs.reminders import prepare_reminders
from duebook.operators.aging import aging
from duebook.operators.reminders import DUE_SOON_DAYS, ReminderTemplate
from duebook.plans.frames import union_by_name
from duebook.schema import AP, AR, NETTING_REQUESTS, SUBMISSIONS, TABLES, UPDATES
from duebook.sources.files import read_table
from duebook.sources.outbox import Outbox
from duebook.sources.store import Draft, Replace, Run, TableStore, Version

AGING_REPORTS = {AR: "ar_aging", AP: "ap_aging"}

STAGES = (
    (UPDATES, apply_updates),
    (SUBMISSIONS, ingest_submissions),
    (NETTING_REQUESTS, net_requests),
)


def close_day(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    now: datetime,
    carry_on: bool = False,
    letter: ReminderTemplate = ReminderTemplate(),
) -> DataFrame:
    """Run the daily close on the ledger and three feeds in ``input_folder``; return its summary.

    Writes ``ledger`` and ``outbox`` under ``output_folder``. The ``ledger`` store holds the six
    tables, each stage's audit trail and rejected rows, and both aging reports as one version;
    ``outbox`` holds the reminders. Each stage is checkpointed, so an interrupted run can be
    resumed by calling again with the same ``now``.

    A close is final. Rerunning it returns its summary without modifying any table, even after
    later closes. A new close dated before the latest one is rejected.

    With ``carry_on``, the run starts from the last closed ledger in ``output_folder``, and
    ``input_folder`` only needs to contain the feeds.
    """
    output_store = TableStore(spark, f"{output_folder}/ledger")
    run = Run("close", now.strftime("%Y%m%dT%H%M%S%f"))
    closed = output_store.apply(_close, input_folder, now, run, carry_on, run=run)
    if max(output_store.current().runs[run.job]) == run.id:
        outbox = Outbox(spark, f"{output_folder}/outbox")
        prepare_reminders(outbox, closed.ledger(), now.date(), letter)
    return close_summary(closed, now.date())


def _close(
    draft: Draft, input_folder: str, now: datetime, run: Run, carry_on: bool
) -> None:
    latest_run_id = max(draft.runs.get(run.job, {}), default="")
    if latest_run_id > run.id:
        raise ValueError(
            f"the close of {now} would undo the later close {latest_run_id}"
        )
    if carry_on and not latest_run_id:
        raise LookupError("no day has been closed that this one could carry on from")

    # Include the version in the path so stages only resume against the ledger they started from.
    staging_path = f"{draft.root}/closes/v{draft.number}-{run.id}"
    staging_store = TableStore(
        draft.spark, staging_path, origin=None if carry_on else input_folder
    )
    if carry_on:
        staging_store.apply(_carry_forward_tables, draft, run=Run("ledger", run.id))
    for feed, stage in STAGES:
        feed_df = read_table(draft.spark, input_folder, feed)
        staging_store.apply(stage, feed_df, now, run=Run(feed.name, run.id))

    draft.tables.update(staging_store.current().tables)
    ledger, day = draft.ledger(), now.date()
    draft.write(
        *(
            Replace(name, aging(ledger, side, day))
            for side, name in AGING_REPORTS.items()
        )
    )


def _carry_forward_tables(draft: Draft, closed: Version) -> None:
    for name in (*(table.name for table in TABLES), APPLIED_UPDATES):
        draft.tables[name] = closed.tables[name]


def close_summary(closed: Version, day: date) -> DataFrame:
    """Aggregate a close's invoice counts, amounts and reminders due by side and aging bucket."""
    days_late = days_past_due(day)
    in_reminder_window = when(col("side") == AR, days_late > 0).otherwise(
        days_late.between(-DUE_SOON_DAYS, 0)
    )
    aging_df = union_by_name(
        closed.read(name).withColumn("side", lit(side))
        for side, name in AGING_REPORTS.items()
    )
    return aging_df.groupBy("side", "aging_bucket").agg(
        count("*").alias("invoice_count"),
        F.sum("invoice_amount").alias("invoice_total"),
        F.sum("paid_amount").alias("paid_total"),
        F.sum("remaining_amount").alias("remaining_total"),
        count_if((col("remaining_amount") > 0) & in_reminder_window).alias(
            "reminder_count"
        ),
    )
