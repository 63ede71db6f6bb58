"""Tests for aging and reminders against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from duebook import AP, read_ledger
from duebook.jobs.reminders import prepare_reminders
from duebook.operators import reminders
from duebook.sources.outbox import DUE_SOON_DIGEST, OVERDUE_NOTICES, Outbox
from tests.books import TODAY, build_sample_ledger
from tests.comparing import collect_sorted_rows, collect_sorted_values

AGING_COLUMNS = ("invoice_id", "remaining_amount", "overdue_days", "aging_bucket")


@pytest.fixture
def firm(spark, folder_of):
    return read_ledger(spark, folder_of(build_sample_ledger()))


def test_builds_and_renders_overdue_notices(firm):
    notices_df = reminders.build_overdue_notices(firm, TODAY)
    rendered_df = reminders.render_notices(
        notices_df, "{customer_name}: {remaining_amount} by {pay_by_date}"
    )
    assert collect_sorted_rows(rendered_df, "invoice_id", "body_html") == [
        (1, "Firm 1: 49500000.00 by 2026-07-30"),
        (2, "Firm 2: 37000000.00 by 2026-07-30"),
        (3, "Firm 3: 27500000.00 by 2026-07-30"),
        (6, "Firm 5: 132000000.00 by 2026-07-30"),
    ]


@pytest.mark.parametrize(
    ("day", "expected"), [(9, []), (10, [(4, 5)]), (15, [(4, 0)]), (16, [])]
)
def test_due_soon_window_spans_six_days(firm, day, expected):
    due_soon_df = reminders.get_payables_due_soon(firm, date(2026, 8, day))
    assert collect_sorted_rows(due_soon_df, "invoice_id", "days_until_due") == expected


def test_digest_is_paginated_into_complete_html_messages(firm):
    due_soon_df = reminders.get_payables_due_soon(
        firm, date(2026, 7, 1), horizon_days=60
    )
    pages_df = reminders.render_digest_pages(
        due_soon_df, page_size=2, row_template="[{invoice_number}]"
    )
    assert collect_sorted_rows(pages_df.drop("message_html")) == [
        (1, 2, 83_500_000, "[AP-2][AP-5]"),
        (2, 1, 8_800, "[AP-4]"),
    ]
    for rows_html, message in collect_sorted_rows(
        pages_df, "rows_html", "message_html"
    ):
        assert (
            message.startswith("<!DOCTYPE html>")
            and f"<tbody>{rows_html}</tbody>" in message
        )


def test_rerun_overwrites_only_reminders_for_run_date(
    spark, firm, empty_folder, tmp_path
):
    outbox = Outbox(spark, str(tmp_path))
    earlier_date = date(2026, 7, 14)
    for run_date in (earlier_date, TODAY, TODAY):
        prepare_reminders(outbox, firm, run_date)
    assert collect_sorted_values(outbox.read(OVERDUE_NOTICES, TODAY), "invoice_id") == [
        1,
        2,
        3,
        6,
    ]

    prepare_reminders(outbox, read_ledger(spark, empty_folder), TODAY)
    assert outbox.read(OVERDUE_NOTICES, TODAY).isEmpty()
    assert collect_sorted_values(
        outbox.read(OVERDUE_NOTICES, earlier_date), "invoice_id"
    ) == [1, 2, 3]
    assert collect_sorted_values(
        outbox.read(DUE_SOON_DIGEST, earlier_date), "remaining_total"
    ) == [6_500_000]
