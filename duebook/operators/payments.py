"""Validate incoming receipts and disbursements before they are recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, isnull, when

from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.intake import DUPLICATE_NUMBER
from duebook.operators.loading import INVALID
from duebook.operators.quality import first_broken, build_line_rules, with_defaults
from duebook.plans.frames import union_by_name
from duebook.plans.joins import lookup_join, salted_lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import INVOICE, PAYMENTS

RECORDED = "RECORDED"
INVOICE_NOT_FOUND = "INVOICE_NOT_FOUND"

_NUMBER_KEY = ["number_key", "side"]


def validate_payments(ledger: Ledger, lines: DataFrame) -> DataFrame:
    """Apply defaults and add the ``outcome`` each line would get if inserted in line order.

    The outcome is the first that applies: ``INVALID`` with the ``broken_rule``,
    ``INVOICE_NOT_FOUND`` if ``invoice_id`` matches no stored invoice, ``DUPLICATE_NUMBER`` if a
    stored payment or an earlier recorded line has the same number, and otherwise ``RECORDED``.
    All checks include deleted rows. The source ``payment_id`` is dropped.
    """
    rules = [
        rule for rule in build_line_rules(PAYMENTS) if rule.field.name != PAYMENTS.id
    ]
    incoming = with_defaults(Ledger(lambda _: lines)).payments.drop(PAYMENTS.id)
    invoices = ledger.invoices.join(
        incoming.select(*INVOICE).distinct(), INVOICE, "left_semi"
    )
    validated = materialize(
        lookup_join(
            incoming, invoices.selectExpr(*INVOICE, "true AS found").distinct(), INVOICE
        )
        .withColumn("broken_rule", first_broken(rules))
        .withColumn("number_key", match_key(PAYMENTS.key))
    )

    candidate_numbers = validated.where("broken_rule IS NULL AND found").select(
        *_NUMBER_KEY, "line_id"
    )
    existing_numbers = ledger.payments.select(
        "side", match_key(PAYMENTS.key).alias("number_key")
    ).join(candidate_numbers.select(*_NUMBER_KEY).distinct(), _NUMBER_KEY, "left_semi")
    first_occurrences = (
        union_by_name([candidate_numbers, existing_numbers])
        .groupBy(*_NUMBER_KEY)
        .agg(when(every(isnotnull("line_id")), F.min("line_id")).alias("holder"))
    )
    outcome = (
        when(isnotnull("broken_rule"), INVALID)
        .when(isnull("found"), INVOICE_NOT_FOUND)
        .when(col("line_id") == col("holder"), RECORDED)
        .otherwise(DUPLICATE_NUMBER)
    )
    joined = salted_lookup_join(validated, first_occurrences, _NUMBER_KEY, "line_id")
    return joined.select(*incoming.columns, "broken_rule", outcome.alias("outcome"))
