"""Jobs that write daily payment reminders to the outbox."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.ledger import Ledger
from duebook.operators.reminders import (
    READY,
    ReminderTemplate,
    build_reminder_messages,
    render_digest_pages,
    get_payables_due_soon,
    build_overdue_notices,
)
from duebook.plans.concurrency import run_concurrently
from duebook.plans.frames import union_by_name
from duebook.plans.scratch import materialize, scratch_scope
from duebook.sources.outbox import (
    DUE_SOON_DIGEST,
    OVERDUE_MESSAGES,
    OVERDUE_NOTICES,
    UNADDRESSED_MESSAGES,
    Outbox,
)


def prepare_reminders(
    outbox: Outbox,
    ledger: Ledger,
    day: date,
    template: ReminderTemplate = ReminderTemplate(),
) -> None:
    """Write overdue notices and the due-soon digest to the outbox, overwriting that day's data."""
    notices = build_overdue_notices(ledger, day).withColumn(
        "body_html", template.html()
    )
    with scratch_scope():
        run_concurrently(
            ledger.spark,
            lambda: outbox.put(OVERDUE_NOTICES, day, notices),
            lambda: outbox.put(
                DUE_SOON_DIGEST,
                day,
                render_digest_pages(get_payables_due_soon(ledger, day)),
            ),
        )


def prepare_mailing(
    outbox: Outbox, ledger: Ledger, day: date, template: ReminderTemplate
) -> DataFrame:
    """Overwrite the overdue messages for ``day`` and return all of them as stored.

    Messages without a valid address are stored separately, so a mailer can send the rest without
    further validation.
    """
    with scratch_scope():
        messages = build_reminder_messages(
            materialize(build_overdue_notices(ledger, day)), template
        )
        is_ready = col("delivery") == READY
        return union_by_name(
            run_concurrently(
                ledger.spark,
                partial(outbox.put, OVERDUE_MESSAGES, day, messages.where(is_ready)),
                partial(
                    outbox.put, UNADDRESSED_MESSAGES, day, messages.where(~is_ready)
                ),
            )
        )
