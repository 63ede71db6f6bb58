"""Tests for invoice ingestion against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

from duebook import AP, AR
from duebook.jobs.intake import (
    REJECTED_SUBMISSIONS,
    ingest_submissions,
    ingested_invoices,
    submission_outcomes,
)
from duebook.operators.quality import find_ledger_violations
from duebook.schema import SUBMISSIONS
from duebook.sources.files import read_table
from tests.books import NOW, build_sample_ledger
from tests.comparing import collect_sorted_rows

# Listed in arrival order. Most cases also violate a later rule, which must not be reported.
VALIDATION_CASES = [
    ("MISSING_FIELD", {"due_date": "  ", "invoice_type": "ar"}),
    ("BAD_TYPE", {"invoice_type": "ar", "amount": "-1"}),
    ("AMOUNT_NOT_NUMERIC", {"amount": "1,000", "tax_rate": "x"}),
    ("AMOUNT_NOT_POSITIVE", {"amount": "0.0000004", "tax_rate": "x"}),
    ("RATE_NOT_NUMERIC", {"tax_rate": "10%", "invoice_date": "x"}),
    ("RATE_NEGATIVE", {"tax_rate": "-" + "9" * 50, "invoice_date": "x"}),
    ("BAD_INVOICE_DATE", {"invoice_date": "2026-02-30", "due_date": "x"}),
    ("BAD_DUE_DATE", {"due_date": "2026-8-27", "partner_code": "x"}),
    ("DUE_BEFORE_INVOICE", {"due_date": "2026-07-26", "partner_code": "x"}),
    ("PARTNER_NOT_FOUND", {"partner_code": "SUPP-001", "invoice_number": "AR-1"}),
    ("PARTNER_NOT_FOUND", {"partner_code": "CUST-009"}),
    ("DUPLICATE_NUMBER", {"invoice_number": "ar-1 ", "amount": "0.004"}),
    ("CONSTRAINT_VIOLATION", {"invoice_number": "AR-40"}),
    ("CONSTRAINT_VIOLATION", {"invoice_number": "AR-40"}),
    ("CONSTRAINT_VIOLATION", {"amount": "9999999999999999.995", "tax_rate": "0"}),
    ("CONSTRAINT_VIOLATION", {"description": "x" * 251}),
    ("CONSTRAINT_VIOLATION", {"invoice_number": "TWICE", "amount": "0.004"}),
    ("ACCEPTED", {"invoice_number": "TWICE"}),
    ("DUPLICATE_NUMBER", {"invoice_number": "twice", "amount": "0.004"}),
    (
        "ACCEPTED",
        {"invoice_number": "AR-1", "invoice_type": AP, "partner_code": " supp-001"},
    ),
]


def test_validation_reports_first_failed_rule_per_submission(
    spark, folder_of, store_of
):
    builder = (
        build_sample_ledger()
        .partner(AR, 9, is_deleted=True)
        .invoice(AR, 40, 1, 5, is_deleted=True)
    )
    for _, fields in VALIDATION_CASES:
        builder.submission(**fields)
    folder = folder_of(builder)
    submissions_df = read_table(spark, folder, SUBMISSIONS)
    version = store_of(folder).apply(ingest_submissions, submissions_df, NOW)

    expected_outcomes = [outcome for outcome, _ in VALIDATION_CASES]
    actual_outcomes = collect_sorted_rows(
        submission_outcomes(version), "submission_id", "outcome"
    )
    assert actual_outcomes == list(enumerate(expected_outcomes, start=1))
    labeled_rows = [
        (*row, outcome)
        for row, outcome in zip(collect_sorted_rows(submissions_df), expected_outcomes)
    ]
    expected_rejected = [row for row in labeled_rows if row[-1] != "ACCEPTED"]
    assert collect_sorted_rows(version.read(REJECTED_SUBMISSIONS)) == expected_rejected
    assert find_ledger_violations(version.ledger()).isEmpty()


def test_ingestion_computes_tax_assigns_ids_and_is_idempotent(
    spark, folder_of, store_of
):
    builder = build_sample_ledger().submission(amount="15000000", description=" Bolts ")
    builder.submission(amount="1.25").submission(amount="10.004", tax_rate="0.5")
    folder = folder_of(builder)
    store = store_of(folder)
    submissions_df = read_table(spark, folder, SUBMISSIONS)
    columns = (
        "invoice_id",
        "amount",
        "tax_amount",
        "total_amount",
        "description",
        "status",
    )
    for _ in range(2):
        version = store.apply(ingest_submissions, submissions_df, NOW)
        assert collect_sorted_rows(ingested_invoices(version), *columns) == [
            (7, 15_000_000, 1_500_000, 16_500_000, "Bolts", "Unpaid"),
            (8, Decimal("1.25"), Decimal("0.13"), Decimal("1.38"), "", "Unpaid"),
            (9, 10, 5, Decimal("15.01"), "", "Unpaid"),
        ]
        assert version.read("ar_invoices").count() == 9
        assert (
            collect_sorted_rows(submission_outcomes(version), "outcome")
            == [("ACCEPTED",)] * 3
        )
