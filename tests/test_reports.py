"""Tests for reports on the sample ledger, with hand-computed expected rows and column types."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from duebook import AP, AR
from duebook.queries import forecasts, reports
from duebook.schema import MONEY, MONEY_TOTAL
from tests.books import TODAY, build_sample_ledger
from tests.comparing import assert_same_rows


def _assert_report(report, expected_types, expected_rows):
    assert [type_name for _, type_name in report.dtypes] == expected_types.split()
    assert_same_rows(report, expected_rows)


def test_interest_accrues_from_due_date_on_outstanding_balance(spark, folder_of):
    # 10% a year is a daily rate of 1/3650. Invoice 2 accrues 4 days on 77 million and 53 on 37 million.
    _assert_report(
        reports.late_payment_interest(spark, folder_of(build_sample_ledger())),
        f"bigint bigint bigint {MONEY} boolean",
        [
            (1, 1, 118, Decimal("1600273.97"), True),
            (2, 2, 57, Decimal("621643.84"), True),
            (3, 3, 17, Decimal("128082.19"), True),
            (6, 5, 12, Decimal("433972.60"), True),
        ],
    )


def test_payment_run_allocates_current_month_receipts_by_earliest_due_date(
    spark, folder_of
):
    builder = build_sample_ledger().payment(AR, 6, 90_000_000, "2026-07-02")
    _assert_report(
        reports.payment_run_proposal(spark, folder_of(builder)),
        f"bigint string bigint date {MONEY} {MONEY} string",
        [
            (1, "AP-1", 1, date(2026, 5, 10), 88_000_000, 88_000_000, "PAY"),
            (2, "AP-2", 2, date(2026, 7, 15), 6_500_000, 2_000_000, "PART_PAY"),
            (5, "AP-5", 5, date(2026, 7, 20), 77_000_000, 0, "DEFER"),
        ],
    )


def test_backdated_entries_restate_prior_month_end_balances(spark, folder_of):
    builder = build_sample_ledger().payment(
        AR, 1, 9_500_000, "2026-04-20", created_at="2026-06-02"
    )
    builder.invoice(AP, 6, 4, 700, "2026-05-31", created_at="2026-06-01")
    _assert_report(
        reports.backdated_restatement(spark, folder_of(builder)),
        f"string bigint date {MONEY_TOTAL} {MONEY_TOTAL} {MONEY_TOTAL}",
        [
            (AR, 1, date(2026, 4, 30), 49_500_000, 40_000_000, -9_500_000),
            (AR, 1, date(2026, 5, 31), 49_500_000, 40_000_000, -9_500_000),
            (AP, 4, date(2026, 5, 31), 0, 700, 700),
        ],
    )


def test_credit_limit_breach_ends_when_balance_returns_to_limit(spark, folder_of):
    builder = (
        build_sample_ledger()
        .partner(AR, 6, credit_limit=100)
        .invoice(AR, 7, 6, 100, "2026-07-01")
    )
    builder.invoice(AR, 8, 6, 20, "2026-07-05").invoice(AR, 9, 6, 30, "2026-07-07")
    builder.payment(AR, 8, 50, "2026-07-10").invoice(AR, 10, 6, 1, "2026-07-26")
    _assert_report(
        reports.credit_limit_breaches(spark, folder_of(builder)),
        f"bigint date date bigint {MONEY_TOTAL} boolean",
        [
            (6, date(2026, 7, 5), date(2026, 7, 9), 5, 150, False),
            (6, date(2026, 7, 26), TODAY, 2, 101, True),
        ],
    )


def test_collection_cohorts_are_tracked_through_end_of_june(spark, folder_of):
    _assert_report(
        reports.collection_cohorts(spark, folder_of(build_sample_ledger())),
        f"date bigint {MONEY_TOTAL} {MONEY_TOTAL} double",
        [
            *((date(2026, 3, 1), months, 49_500_000, 0, 0) for months in range(4)),
            (date(2026, 5, 1), 0, 77_000_000, 0, 0),
            (date(2026, 5, 1), 1, 77_000_000, 40_000_000, 40 / 77),
            (date(2026, 6, 1), 0, 192_500_000, 33_000_000, 33 / 192.5),
        ],
    )


def test_bad_debt_allowance_reflects_probability_of_default(spark, folder_of):
    # One of three transitions from Current is to paid. The other two lead to an absorbing bucket.
    builder = build_sample_ledger().invoice(AR, 7, 3, 10, "2026-04-02", "2026-05-02")
    builder.payment(AR, 7, 10, "2026-05-01")
    _assert_report(
        forecasts.bad_debt_allowance(spark, folder_of(builder)),
        f"string bigint double {MONEY_TOTAL} double",
        [
            ("Current", 3, 2 / 3, 159_500_000, 159_500_000 * 2 / 3),
            ("1-30 Days", 1, 1, 37_000_000, 37_000_000),
            ("31-60 Days", 0, 1, 0, 0),
            ("61-90 Days", 1, 1, 0, 0),
            ("90+ Days", 0, 1, 49_500_000, 49_500_000),
        ],
    )
