"""Aging reports and payment reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs.reminders import prepare_mailing
from duebook.operators import reminders
from duebook.operators.aging import aging, aging_listing, aging_report, register_views
from duebook.queries.setting import QUARTER_END, RUN_DAY, new_outbox
from duebook.schema import AP, AR
from duebook.sources.files import read_ledger
from duebook.sources.outbox import DUE_SOON_DIGEST, OVERDUE_NOTICES

KEY_CUSTOMER = "KH-00000001"
CONTACT_ADDRESS = "accounts@ledger.example"


def ar_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid amount, outstanding balance and aging of each customer invoice."""
    return aging(read_ledger(spark, folder, [AR]), AR, RUN_DAY)


def ap_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid amount, outstanding balance and aging of each supplier invoice."""
    return aging(read_ledger(spark, folder, [AP]), AP, RUN_DAY)


def ar_aging_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return receivables aging as of the end of the first quarter, in report order."""
    return aging_report(read_ledger(spark, folder, [AR]), AR, QUARTER_END)


def ap_aging_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return payables aging as of the end of the first quarter, in report order."""
    return aging_report(read_ledger(spark, folder, [AP]), AP, QUARTER_END)


def customer_aging_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aging report as of the run date for one customer, the largest account."""
    return aging_report(
        read_ledger(spark, folder, [AR]), AR, RUN_DAY, partner_code=KEY_CUSTOMER
    )


def aging_views_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Register AR and AP aging as SQL views and query the short listing from them."""
    register_views(read_ledger(spark, folder), RUN_DAY)
    return aging_listing(spark)


def ar_overdue_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Write one reminder per overdue customer invoice to the outbox."""
    notices = reminders.build_overdue_notices(read_ledger(spark, folder, [AR]), RUN_DAY)
    return new_outbox(spark).put(OVERDUE_NOTICES, RUN_DAY, notices)


def ar_notice_html(spark: SparkSession, folder: str) -> DataFrame:
    """Write overdue notices to the outbox as HTML message bodies."""
    notices = reminders.build_overdue_notices(read_ledger(spark, folder, [AR]), RUN_DAY)
    messages = reminders.render_notices(notices).select(
        "invoice_id", "email", "body_html"
    )
    return new_outbox(spark).put(OVERDUE_NOTICES, RUN_DAY, messages)


def overdue_mailing(spark: SparkSession, folder: str) -> DataFrame:
    """Write complete overdue reminder emails to the outbox, separating those with no address."""
    template = reminders.ReminderTemplate(contact=CONTACT_ADDRESS)
    return prepare_mailing(
        new_outbox(spark), read_ledger(spark, folder, [AR]), RUN_DAY, template
    )


def ap_due_soon(spark: SparkSession, folder: str) -> DataFrame:
    """Return open supplier invoices due within five days."""
    return reminders.get_payables_due_soon(read_ledger(spark, folder, [AP]), RUN_DAY)


def ap_digest_html(spark: SparkSession, folder: str) -> DataFrame:
    """Write payables due soon to the outbox as HTML pages and list each page's rows."""
    pages = reminders.render_digest_pages(ap_due_soon(spark, folder))
    return new_outbox(spark).put(DUE_SOON_DIGEST, RUN_DAY, pages).drop("message_html")
