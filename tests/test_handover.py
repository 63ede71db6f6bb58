"""Tests for downstream ledger outputs: the journal, reminder messages and version diffs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from duebook import AP, AR, TableStore, read_ledger
from duebook.jobs import journal
from duebook.jobs.reminders import prepare_mailing
from duebook.operators.journal import postings
from duebook.operators.reminders import ReminderTemplate
from duebook.reports.differences import diff_versions
from duebook.schema import PAYMENTS, Table
from duebook.sources.outbox import OVERDUE_MESSAGES, UNADDRESSED_MESSAGES, Outbox
from duebook.sources.store import attach_ledger
from tests.books import TODAY, LedgerBuilder, days_ago, build_sample_ledger
from tests.comparing import collect_sorted_rows, collect_sorted_values


def test_ap_invoice_and_payments_produce_double_entry_postings(spark, folder_of):
    builder = LedgerBuilder().partner(AP, 1).invoice(AP, 7, 1, 110, tax_amount=10)
    builder.payment(AP, 7, 30, payment_method="Cash").payment(AP, 7, 5, is_deleted=True)
    postings_df = postings(read_ledger(spark, folder_of(builder)))
    assert collect_sorted_rows(
        postings_df, "entry_type", "account", "signed_amount"
    ) == [
        ("INVOICE", "INPUT_TAX", 10),
        ("INVOICE", "PAYABLES", -110),
        ("INVOICE", "PURCHASES", 100),
        ("PAYMENT", "CASH", -30),
        ("PAYMENT", "PAYABLES", 30),
    ]


@pytest.mark.parametrize(
    ("lost", "place"), [("account = 'BANK'", "PAYMENT"), ("entry_id = 6", "control")]
)
def test_journal_that_fails_reconciliation_is_not_published(
    spark, folder_of, tmp_path, monkeypatch, lost, place
):
    monkeypatch.setattr(
        journal, "postings", lambda ledger: postings(ledger).where(~expr(lost))
    )
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match=place):
        store.apply(
            journal.post_journal, read_ledger(spark, folder_of(build_sample_ledger()))
        )
    assert store.current().number == 0


def test_mailing_renders_full_html_and_separates_invalid_recipients(
    spark, folder_of, tmp_path
):
    builder = LedgerBuilder()
    for n, email in enumerate(
        [" a@b ", None, "n/a", "a@@b", "@b", "a b@c", "é@c", "a@b\n"]
    ):
        builder.partner(AR, n, email=email, company_name="<{contact}> & 5%")
        builder.invoice(AR, n, n, 12, due=days_ago(3))
    ledger = read_ledger(spark, folder_of(builder))
    outbox = Outbox(spark, str(tmp_path))
    prepare_mailing(
        outbox, ledger, TODAY, ReminderTemplate(contact="desk@firm.example")
    )
    tomorrow = TODAY + timedelta(1)
    for _ in range(2):
        prepare_mailing(
            outbox, ledger, tomorrow, ReminderTemplate("p{width:9%} {overdue_days}")
        )

    ((invoice_id, recipient, delivery_status, html),) = collect_sorted_rows(
        outbox.read(OVERDUE_MESSAGES, TODAY)
    )
    assert (invoice_id, recipient, delivery_status) == (0, "a@b", "READY")
    assert html.startswith("<!DOCTYPE html>") and html.endswith("</html>")
    expected_fragments = [
        "&lt;{contact}&gt; &amp; 5%",
        "AR-0",
        "2026-07-24",
        "12.00 VND",
        "2026-07-30",
        "desk@",
    ]
    assert sorted(expected_fragments, key=html.index) == expected_fragments
    assert collect_sorted_values(
        outbox.read(UNADDRESSED_MESSAGES, TODAY), "invoice_id"
    ) == list(range(1, 8))
    assert collect_sorted_values(
        outbox.read(OVERDUE_MESSAGES, tomorrow), "message_html"
    ) == ["p{width:9%} 4"]


def test_diff_versions_compares_values_exactly(spark, folder_of, tmp_path):
    old = (
        LedgerBuilder()
        .partner(AR, 1)
        .partner(AR, 2)
        .partner(AP, 1)
        .invoice(AR, 1, 1, 5)
    )
    # This timestamp falls in a DST gap, so it does not exist in the session time zone.
    new = (
        LedgerBuilder()
        .partner(AR, 3)
        .partner(AR, 1, email="", updated_at="2026-03-08 02:30:00.25")
    )
    new.partner(AP, 1).invoice(AR, 1, 1, 5, invoice_number="ar-1", tax_amount=1000)
    store = TableStore(spark, str(tmp_path))
    old_version, new_version = (
        store.apply(attach_ledger, folder_of(builder)) for builder in (old, new)
    )
    timestamps = "2026-01-01 08:00:00.000000", "2026-03-08 02:30:00.250000"
    assert collect_sorted_rows(diff_versions(old_version, new_version)) == [
        ("ar_customers", 1, "email", "CHANGED", None, ""),
        ("ar_customers", 1, "updated_at", "CHANGED", *timestamps),
        ("ar_customers", 2, "*", "REMOVED", None, None),
        ("ar_customers", 3, "*", "ADDED", None, None),
        ("ar_invoices", 1, "invoice_number", "CHANGED", "AR-1", "ar-1"),
        ("ar_invoices", 1, "tax_amount", "CHANGED", "0.00", "1000.00"),
    ]
    self_diff_df = diff_versions(new_version, new_version)
    assert self_diff_df.isEmpty() and not self_diff_df.inputFiles()


def test_diff_versions_handles_null_and_duplicate_ids(spark, folder_of, tmp_path):
    # The invalid rows are synthetic test data.
    old = (
        LedgerBuilder()
        .partner(AR, 1)
        .partner(AR, 1)
        .partner(AR, 2)
        .invoice(AR, None, 1, 5)
    )
    new = (
        LedgerBuilder()
        .partner(AR, 1, email="a")
        .partner(AR, 2)
        .partner(AR, 2)
        .invoice(AR, None, 1, 5)
    )
    old.rows[Table(AP, PAYMENTS)].append({})
    new.rows[Table(AR, PAYMENTS)].append({})
    store = TableStore(spark, str(tmp_path))
    old_version, new_version = (
        store.apply(attach_ledger, folder_of(builder)) for builder in (old, new)
    )
    assert collect_sorted_rows(diff_versions(old_version, new_version)) == [
        ("ap_payments", None, "*", "REMOVED", None, None),
        ("ar_customers", 1, "email", "CHANGED", None, "a"),
        ("ar_customers", 1, "email", "CHANGED", None, "a"),
        ("ar_invoices", None, "*", "ADDED", None, None),
        ("ar_invoices", None, "*", "REMOVED", None, None),
        ("ar_payments", None, "*", "ADDED", None, None),
    ]
