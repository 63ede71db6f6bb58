"""Validate submitted invoice forms and convert the accepted ones to ledger invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit

from duebook.functions.money import multiply_by_rate
from duebook.functions.parsing import parse_day, parse_number
from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.identifiers import with_new_ids
from duebook.operators.partners import lookup_partners_by_code
from duebook.operators.quality import (
    first_broken,
    build_field_rules,
    with_audit_timestamps,
)
from duebook.plans.frames import union_by_name
from duebook.plans.joins import lookup_join, salted_lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import FORM_FIELDS, INVOICES, MONEY, UNPAID

ACCEPTED = "ACCEPTED"
DUPLICATE_NUMBER = "DUPLICATE_NUMBER"

_REQUIRED_FIELDS = [name for name in FORM_FIELDS if name != "description"]
_FORM_RULES = {
    "MISSING_FIELD": "has_blank",
    "BAD_TYPE": "invoice_type NOT IN ('AR', 'AP')",
    "AMOUNT_NOT_NUMERIC": "amount IS NULL",
    "AMOUNT_NOT_POSITIVE": "amount <= 0",
    "RATE_NOT_NUMERIC": "tax_rate IS NULL",
    "RATE_NEGATIVE": "tax_rate < 0",
    "BAD_INVOICE_DATE": "invoice_date IS NULL",
    "BAD_DUE_DATE": "due_date IS NULL",
    "DUE_BEFORE_INVOICE": "due_date < invoice_date",
}
_LEDGER_RULES = {
    "PARTNER_NOT_FOUND": "partner_id IS NULL",
    # No form can reuse a soft-deleted invoice's number, so such forms do not duplicate each other.
    DUPLICATE_NUMBER: "coalesce(held_by_live, submission_id > first_claim)",
    "CONSTRAINT_VIOLATION": "held_by_deleted OR NOT fits",
}
_INVOICE_NUMBER_KEY = ["number_key", "side"]


def _first_failed_rule(rules: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def parse_forms(submissions: DataFrame) -> DataFrame:
    """Trim form fields and parse numbers and dates. Unparseable values become null."""
    trimmed = submissions.selectExpr(
        "submission_id",
        *(f"nullif(trim({name}), '') AS {name}" for name in _REQUIRED_FIELDS),
        "coalesce(trim(description), '') AS description",
    )
    return trimmed.withColumns(
        {
            "has_blank": expr(
                " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS)
            ),
            **{name: parse_day(col(name)) for name in ("invoice_date", "due_date")},
            **{name: parse_number(col(name)) for name in ("amount", "tax_rate")},
        }
    )


def validate_forms(submissions: DataFrame) -> DataFrame:
    """Apply :func:`parse_forms` and add the first failed form-level rule as ``reject_reason``."""
    return parse_forms(submissions).withColumn(
        "reject_reason", _first_failed_rule(_FORM_RULES)
    )


def with_tax(forms: DataFrame) -> DataFrame:
    """Compute ``tax_amount`` and ``total_amount``, and round them and ``amount`` to cents.

    Each is rounded from its exact value, so the three may disagree by a cent. Values that
    overflow the money type become null.
    """
    amount, rate = col("amount"), col("tax_rate")
    return forms.withColumns(
        {
            "amount": amount.try_cast(MONEY),
            "tax_amount": multiply_by_rate(amount, rate),
            "total_amount": multiply_by_rate(amount, rate + 1),
        }
    )


def with_partner_ids(ledger: Ledger, forms: DataFrame) -> DataFrame:
    """Add ``side`` and look up ``partner_id`` and ``tax_code`` by partner code (null if absent)."""
    keyed = forms.withColumns(
        {"side": col("invoice_type"), "code_key": match_key("partner_code")}
    )
    return lookup_join(
        keyed, lookup_partners_by_code(ledger, keyed), ["code_key", "side"]
    ).drop("code_key")


def validate_submissions(ledger: Ledger, submissions: DataFrame) -> DataFrame:
    """Assign each submission an ``outcome`` as if the submissions were processed sequentially.

    Form-level rules run first, then ``PARTNER_NOT_FOUND``, ``DUPLICATE_NUMBER`` (a non-deleted
    invoice or an earlier accepted submission uses the number) and ``CONSTRAINT_VIOLATION`` (a
    soft-deleted invoice uses it, or a value violates a column constraint). Only accepted rows are
    guaranteed to have a ``partner_id`` and amounts.
    """
    forms = with_partner_ids(ledger, with_tax(validate_forms(submissions)))
    present_fields = [field for field in INVOICES.fields if field.name in forms.columns]
    invoice_columns = [
        "submission_id",
        "side",
        *(field.name for field in present_fields),
    ]
    forms = materialize(
        forms.select(
            *invoice_columns,
            "reject_reason",
            match_key("invoice_number").alias("number_key"),
            first_broken(build_field_rules(present_fields)).isNull().alias("fits"),
        )
    )
    outcome = coalesce(
        "reject_reason", _first_failed_rule(_LEDGER_RULES), lit(ACCEPTED)
    )
    joined = salted_lookup_join(
        forms,
        _get_invoice_number_usage(ledger, forms),
        _INVOICE_NUMBER_KEY,
        "submission_id",
    )
    return joined.select(*invoice_columns, outcome.alias("outcome"))


def _get_invoice_number_usage(ledger: Ledger, forms: DataFrame) -> DataFrame:
    """Return ledger usage flags and the first eligible submission for each submitted number."""
    candidates = forms.where("reject_reason IS NULL AND partner_id IS NOT NULL")
    existing_numbers = ledger.invoices.select(
        "side", match_key("invoice_number").alias("number_key"), "is_deleted"
    ).join(
        candidates.select(*_INVOICE_NUMBER_KEY).distinct(),
        _INVOICE_NUMBER_KEY,
        "left_semi",
    )
    submitted_numbers = candidates.where("fits").select(
        *_INVOICE_NUMBER_KEY, "submission_id"
    )
    return (
        union_by_name([existing_numbers, submitted_numbers])
        .groupBy(*_INVOICE_NUMBER_KEY)
        .agg(
            bool_or(~col("is_deleted")).alias("held_by_live"),
            bool_or("is_deleted").alias("held_by_deleted"),
            F.min("submission_id").alias("first_claim"),
        )
    )


def build_new_invoices(
    ledger: Ledger, validated: DataFrame, now: datetime
) -> DataFrame:
    """Convert accepted submissions to unpaid invoices, assigning new ids in submission order."""
    accepted = validated.where(col("outcome") == ACCEPTED)
    invoices = with_new_ids(accepted, ledger.invoices, "invoice_id", ["submission_id"])
    return with_audit_timestamps(invoices, now).withColumns(
        {"status": lit(UNPAID), "is_deleted": lit(False)}
    )
