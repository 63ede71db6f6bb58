"""Ingest invoice submissions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.operators.identifiers import appended_rows
from duebook.operators.intake import ACCEPTED, validate_submissions, build_new_invoices
from duebook.plans.frames import (
    content_hash,
    conform_to_schema,
    union_by_name,
    filter_unprocessed,
)
from duebook.plans.scratch import materialize
from duebook.schema import INVOICE, INVOICES, MONEY
from duebook.sources.store import Append, Draft, Version, build_inserts

ACCEPTED_SUBMISSIONS = "accepted_submissions"
REJECTED_SUBMISSIONS = "rejected_submissions"
_VALIDATED_SUBMISSIONS = "judged_submissions"


def ingest_submissions(draft: Draft, submissions: DataFrame, now: datetime) -> None:
    """Append valid submissions to their side's invoices and quarantine the rest as submitted.

    Ingestion is idempotent: a submission already processed with the same id and content is skipped.
    """
    ledger = draft.ledger()
    submissions = filter_unprocessed(
        submissions, draft.read(_VALIDATED_SUBMISSIONS, "content_hash binary")
    )
    validated = materialize(validate_submissions(ledger, submissions))
    invoices = materialize(build_new_invoices(draft.newest(), validated, now))
    rejection_reasons = validated.where(col("outcome") != ACCEPTED).select(
        "submission_id", "outcome"
    )
    draft.write(
        *build_inserts(INVOICES, invoices),
        Append(
            ACCEPTED_SUBMISSIONS, invoices.select("submission_id", "outcome", *INVOICE)
        ),
        Append(
            REJECTED_SUBMISSIONS, submissions.join(rejection_reasons, "submission_id")
        ),
        Append(
            _VALIDATED_SUBMISSIONS,
            submissions.select(content_hash(submissions.columns)),
        ),
    )


def ingested_invoices(version: Version) -> DataFrame:
    """Return the stored invoices created from submissions, each with its ``submission_id``."""
    accepted = version.read(ACCEPTED_SUBMISSIONS)
    return appended_rows(version.ledger().invoices, accepted, "invoice_id")


def submission_outcomes(version: Version) -> DataFrame:
    """Return each submission's outcome, with the stored amounts for accepted submissions."""
    rejected = version.read(REJECTED_SUBMISSIONS).select("submission_id", "outcome")
    return conform_to_schema(
        union_by_name([ingested_invoices(version), rejected]),
        f"submission_id bigint, outcome string, amount {MONEY}, tax_amount {MONEY}, "
        f"total_amount {MONEY}",
    )
