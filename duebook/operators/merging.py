"""Merge each company's duplicate accounts into one surviving account."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    when,
)

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.text import link_key
from duebook.ledger import Ledger
from duebook.operators.identity import find_duplicate_accounts, null_if_placeholder
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import ACCOUNT_KEY

_OPTIONAL_DETAIL_COLUMNS = ["contact_name", "email", "phone", "address", "tax_code"]


class PartnerMerge(NamedTuple):
    """Full ledger rows to write, and a ``log`` with one row per account of a merged company."""

    partners: DataFrame
    invoices: DataFrame
    log: DataFrame


def plan_merge(ledger: Ledger, now: datetime) -> PartnerMerge:
    """Select one survivor per :func:`find_duplicate_accounts` cluster and reassign invoices to it.

    The account with the most invoices survives, which minimizes updates; ties go to the oldest. Its
    blank fields are filled from the most recently updated account that has them, and it gets the
    highest credit limit. The other accounts are soft-deleted.

    Different tax codes indicate different companies. An account whose code differs from the
    retained one is left unchanged and logged with ``tax_code_conflict`` for manual ``REVIEW``.
    """
    counts = ledger.invoices.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("invoice_count")
    )
    duplicates = ledger.partners.join(find_duplicate_accounts(ledger), ACCOUNT_KEY)
    accounts = materialize(
        duplicates.join(counts, ACCOUNT_KEY, "left").fillna(0, "invoice_count")
    )
    flagged_accounts = _with_tax_code_conflicts(accounts)
    golden_records = _build_golden_records(
        flagged_accounts.where("NOT tax_code_conflict")
    )
    candidates = materialize(
        lookup_join(flagged_accounts, golden_records, ["company"], "inner")
    )
    merged = candidates.where("NOT tax_code_conflict AND accounts > 1")

    is_survivor = col("partner_id") == col("best.partner_id")
    survivor_updates = {
        name: when(is_survivor, col(f"best.{name}")).otherwise(col(name))
        for name in (*_OPTIONAL_DETAIL_COLUMNS, "credit_limit")
    }
    id_mapping = merged.where(~is_survivor).select(
        *ACCOUNT_KEY, col("best.partner_id").alias("survivor_id")
    )
    return PartnerMerge(
        partners=merged.withColumns(
            {
                **survivor_updates,
                "is_deleted": ~is_survivor,
                "updated_at": timestamp_ntz_lit(now),
            }
        ),
        invoices=ledger.invoices.join(id_mapping, ACCOUNT_KEY).withColumns(
            {"partner_id": col("survivor_id"), "updated_at": timestamp_ntz_lit(now)}
        ),
        log=_build_merge_log(candidates, is_survivor),
    )


def _survivor_value(value: Column | str) -> Column:
    return min_by(value, struct(-col("invoice_count"), "created_at", "partner_id"))


def _survivor_value_or_latest(value: Column, is_present: Column) -> Column:
    """Return the survivor's value, falling back to the most recently updated account with one."""
    latest = max_by(value, when(is_present, struct("updated_at", "partner_id")))
    return coalesce(
        _survivor_value(when(is_present, value)), latest, _survivor_value(value)
    )


def _tax_key() -> Column:
    return null_if_placeholder("tax_code", link_key("tax_code"))


def _with_tax_code_conflicts(accounts: DataFrame) -> DataFrame:
    tax_key = _tax_key()
    retained_codes = accounts.groupBy("company").agg(
        _survivor_value_or_latest(tax_key, tax_key.isNotNull()).alias("kept_code")
    )
    has_conflict = coalesce(tax_key != col("kept_code"), lit(False))
    return lookup_join(accounts, retained_codes, ["company"], "inner").withColumn(
        "tax_code_conflict", has_conflict
    )


def _build_golden_records(accounts: DataFrame) -> DataFrame:
    """Return the golden record (struct ``best``) and number of ``accounts`` per ``company``."""
    presence_checks = {name: trim(name) != "" for name in _OPTIONAL_DETAIL_COLUMNS}
    presence_checks["tax_code"] = _tax_key().isNotNull()
    golden_record = struct(
        *(
            _survivor_value(name).alias(name)
            for name in ("partner_id", "partner_code", "company_name")
        ),
        *(
            _survivor_value_or_latest(col(name), is_present).alias(name)
            for name, is_present in presence_checks.items()
        ),
        F.max("credit_limit").alias("credit_limit"),
    )
    return accounts.groupBy("company").agg(
        golden_record.alias("best"), count("*").alias("accounts")
    )


def _build_merge_log(candidates: DataFrame, is_survivor: Column) -> DataFrame:
    has_conflict = col("tax_code_conflict")
    return candidates.select(
        "side",
        "partner_id",
        "partner_code",
        "company_name",
        when(is_survivor, "KEPT")
        .when(has_conflict, "REVIEW")
        .otherwise("MERGED")
        .alias("merge_action"),
        col("best.partner_id").alias("survivor_id"),
        col("best.partner_code").alias("survivor_code"),
        col("best.company_name").alias("survivor_name"),
        *(
            col("best")[name].alias(f"survivor_{name}")
            for name in ("tax_code", "email", "phone")
        ),
        when(is_survivor | has_conflict, 0)
        .otherwise(col("invoice_count"))
        .alias("invoices_moved"),
        has_conflict,
    )
