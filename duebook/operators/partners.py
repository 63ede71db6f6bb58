"""Look up partners by code and upsert incoming details into the partner tables."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.identifiers import with_new_ids
from duebook.operators.quality import (
    first_broken,
    build_line_rules,
    with_audit_timestamps,
)
from duebook.plans.scratch import materialize
from duebook.schema import PARTNERS

DETAIL_COLUMNS = [
    "company_name",
    "contact_name",
    "email",
    "phone",
    "address",
    "tax_code",
]
_PARTNER_CODE_KEY = ["code_key", "side"]


def filter_partners(
    ledger: Ledger, partner_id: int | None = None, code: str | None = None
) -> DataFrame:
    """Return non-deleted partners, optionally filtered by ``partner_id`` and ``code``."""
    partners = ledger.live.partners
    if partner_id is not None:
        partners = partners.where(col("partner_id") == partner_id)
    if code is not None:
        partners = partners.where(match_key("partner_code") == match_key(lit(code)))
    return partners


def lookup_partners_by_code(ledger: Ledger, codes: DataFrame) -> DataFrame:
    """Look up ``partner_id`` and ``tax_code`` for each ``code_key`` and ``side`` in ``codes``.

    Deleted partners are excluded. If several partners share a code, the lowest id is used.
    """
    partners = ledger.live.partners.withColumn("code_key", match_key("partner_code"))
    return (
        partners.join(
            codes.select(*_PARTNER_CODE_KEY).distinct(), _PARTNER_CODE_KEY, "left_semi"
        )
        .groupBy(*_PARTNER_CODE_KEY)
        .agg(
            F.min("partner_id").alias("partner_id"),
            min_by("tax_code", "partner_id").alias("tax_code"),
        )
    )


class PartnerUpsert(NamedTuple):
    """Full partner rows to update or insert, and the input lines that failed validation."""

    updated: DataFrame
    inserted: DataFrame
    unusable: DataFrame


def plan_upsert(ledger: Ledger, lines: DataFrame, now: datetime) -> PartnerUpsert:
    """Plan an upsert keyed on partner code, using the latest valid input line for each code.

    That line overwrites the details of every stored partner with its code, including deleted
    partners. Nulls overwrite too. Unmatched codes are inserted as new partners without a credit
    limit. Ids, credit limits and delete flags in the input are ignored.
    """
    upsert_columns = {"side", "partner_code", *DETAIL_COLUMNS}
    rules = [
        rule for rule in build_line_rules(PARTNERS) if rule.field.name in upsert_columns
    ]
    validated = lines.withColumn("broken_rule", first_broken(rules))
    latest = materialize(
        validated.where("broken_rule IS NULL")
        .groupBy("side", match_key("partner_code").alias("code_key"))
        .agg(
            max_by(struct("line_id", "partner_code", *DETAIL_COLUMNS), "line_id").alias(
                "line"
            )
        )
        .select(*_PARTNER_CODE_KEY, "line.*")
    )
    existing = ledger.partners.withColumn("code_key", match_key("partner_code"))
    updated = existing.drop(*DETAIL_COLUMNS).join(
        latest.select(*_PARTNER_CODE_KEY, *DETAIL_COLUMNS), _PARTNER_CODE_KEY
    )
    unmatched = materialize(
        latest.join(existing.select(*_PARTNER_CODE_KEY), _PARTNER_CODE_KEY, "left_anti")
    )
    inserted = with_new_ids(
        unmatched, ledger.partners, "partner_id", ["line_id"]
    ).withColumns({"credit_limit": lit(0), "is_deleted": lit(False)})
    return PartnerUpsert(
        updated=updated.withColumn("updated_at", timestamp_ntz_lit(now)),
        inserted=with_audit_timestamps(inserted, now),
        unusable=validated.where("broken_rule IS NOT NULL"),
    )
